"""SentencePiece encoding into the N best segmentations of each whole text, and decoding.

A text falls into stretches wherever no piece can span two neighbouring characters. Forward Viterbi scores
each distinct stretch once, which gives the best segmentation. The next N - 1 can differ from it only in the
N - 1 stretches where the best path wins most narrowly, and a backward A* search through those finds them.
They are stored as edits to the best, so N segmentations take little more room than one.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    get,
    lit,
    make_valid_utf8,
    reverse,
    size,
    split,
    startswith,
    substr,
    transform,
    unhex,
    when,
)

from tallybook.llm.merge_scores import compute_merge_scores
from tallybook.llm.piece_lattice import Lattice, PieceTrie
from tallybook.llm.tasks import apply_text_udf
from tallybook.llm.words import code_points, lengths_to_offsets

SPACE_MARK = "▁"
# A lattice takes over a hundred times the room of its text.
CHUNK_BYTES = 256 << 10

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {"ids": _IDS_TYPE, "score": pa.float64(), "alternatives": _ALTERNATIVES_TYPE}
)


class PieceModel:
    """A SentencePiece ``.model`` file. A segmentation's score is the sum of its pieces' scores.

    A unigram model stores those, as log probabilities. A BPE model stores only the order of its merges, from which
    ``merge_scores`` derives them. Its best segmentation is then the one that applying the merges gives, but
    for a few words in a thousand.
    """

    def __init__(self, path: Path | str):
        self._processor = sentencepiece.SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )

    @cached_property
    def piece_ids(self) -> dict[str, int]:
        """The pieces that can match text. Control, byte and unused pieces cannot."""
        model = self._processor
        kinds = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        return {
            model.id_to_piece(n): n
            for n in range(len(model))
            if not any(is_kind(n) for is_kind in kinds)
        }

    @cached_property
    def scores(self) -> np.ndarray:
        """The score of each id."""
        scores = self._stored_scores()
        ids = list(self.piece_ids.values())
        if self._is_bpe:
            scores[ids] = compute_merge_scores(
                dict(zip(self.piece_ids, scores[ids].tolist()))
            )
        return scores

    def encode(self, text: Column | str, n_best: int = 4) -> Column:
        """A struct of the best segmentation's ``ids`` and ``score``, and up to ``n_best - 1`` ``alternatives``.

        Alternatives come best first. Each has a ``score`` and ``edits`` in text order, which put their ``ids``
        in place of the best ones from ``start`` up to ``stop``, counted from 0. Equal scores are ordered the same
        way on every run. A null or empty text has no ids, score 0 and no alternatives. A character without
        a piece becomes its UTF-8 bytes, or the unknown id if the model has no byte pieces.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        trie = PieceTrie(self.piece_ids, self.scores, leans_left=self._is_bpe)
        encoder = _Encoder(self._processor, trie, n_best)
        return apply_text_udf(text, encoder.encode, _ENCODING_TYPE, CHUNK_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """The text that the ids spell, or null for null. Control, null and out-of-range ids spell nothing.

        It is the encoded text as the model normalizes it. As in SentencePiece, U+2581 comes back as a space.
        """
        spellings = split(
            lit(",".join(self._spelling(n).hex() for n in range(len(self._processor)))),
            ",",
        )
        spelt = unhex(array_join(transform(ids, lambda n: get(spellings, n)), ""))
        if self._processor.normalize("a").startswith(SPACE_MARK):
            spelt = transform(array(spelt), _strip_leading_space)[0]
        return make_valid_utf8(spelt.cast("string"))

    @cached_property
    def _is_bpe(self) -> bool:
        """Merge ranks are whole numbers, and log probabilities are not."""
        return not (self._stored_scores() % 1).any()

    def _stored_scores(self) -> np.ndarray:
        return np.array(
            [self._processor.get_score(n) for n in range(len(self._processor))]
        )

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if self._processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if piece in self.piece_ids:
            return piece.replace(SPACE_MARK, " ").encode()
        return self._processor.decode([piece_id]).encode()


def encode_documents(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Every row, repeated or not, with ``ids``, ``score`` and ``alternatives`` from ``PieceModel.encode``.

    Only ``text`` is read, whole at any length. Columns of these names are replaced. An empty table gives no rows.
    """
    encoded = docs.withColumn("ids", model.encode("text", n_best))
    return encoded.withColumns(
        {field.name: col("ids")[field.name] for field in _ENCODING_TYPE}
    )


def alternative_ids(ids: Column, alternative: Column) -> Column:
    """All ids of one of the alternatives to the best ``ids``."""

    def edited(so_far: Column, edit: Column) -> Column:
        return concat(
            F.slice(so_far, 1, edit["start"]),
            edit["ids"],
            F.slice(so_far, edit["stop"] + 1, size(so_far)),
        )

    return aggregate(reverse(alternative["edits"]), ids, edited)


def _strip_leading_space(spelt: Column) -> Column:
    return when(startswith(spelt, lit(b" ")), substr(spelt, lit(2))).otherwise(spelt)


class _Encoder:
    """Encodes one chunk of texts after another inside a task."""

    def __init__(
        self,
        processor: sentencepiece.SentencePieceProcessor,
        trie: PieceTrie,
        n_best: int,
    ):
        self._processor = processor
        self._trie = trie
        self._n_best = n_best

    def encode(self, texts: list[str]) -> pa.StructArray:
        stretches, text_offsets = self._stretches(
            [self._processor.normalize(text) for text in texts]
        )
        kinds = stretches.indices.to_numpy()
        lattice = Lattice(self._trie, *_to_code_points(stretches.dictionary))
        fallbacks = [self._fallback(chr(point)) for point in lattice.unknown.tolist()]

        pieces, piece_offsets, scores = lattice.best_paths()
        spelt = pa.concat_arrays([self._own_ids, pa.array(fallbacks, _IDS_TYPE)]).take(
            pieces
        )
        best = _merge_lists(spelt, piece_offsets).take(kinds)
        ids = best.values.to_numpy()
        id_offsets = best.offsets.to_numpy()
        scores, margins = scores[kinds], lattice.margins()[kinds]

        def alternatives(first: int, stop: int, score: float) -> list[dict]:
            closest = (
                first + _smallest_k_indices(margins[first:stop], self._n_best - 1)
            ).tolist()
            own_ids = ids[id_offsets[first] :]
            spans = [
                (id_offsets[stretch : stretch + 2] - id_offsets[first]).tolist()
                for stretch in closest
            ]
            found = []
            for loss, paths in (
                lattice.search(kinds[closest], self._n_best) if closest else ()
            ):
                edits = [
                    (*span, self._ids_of(path, fallbacks))
                    for span, path in zip(spans, paths)
                ]
                if edits := [
                    (start, end, new)
                    for start, end, new in edits
                    if new != own_ids[start:end].tolist()
                ]:
                    found.append({"score": score - loss, "edits": edits})
            return found[: self._n_best - 1]

        bounds = list(zip(text_offsets.tolist(), text_offsets[1:].tolist()))
        totals = [float(scores[first:stop].sum()) for first, stop in bounds]
        others = pa.array(
            [alternatives(*bound, total) for bound, total in zip(bounds, totals)],
            _ALTERNATIVES_TYPE,
        )
        return pa.StructArray.from_arrays(
            [_merge_lists(best, text_offsets), totals, others],
            fields=list(_ENCODING_TYPE),
        )

    def _stretches(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The stretches of all texts, in UTF-32, and the offsets of each text's stretches."""
        points = code_points("".join(texts))
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_cut = np.ones(len(points) + 1, bool)
        is_cut[1:-1] = ~self._trie.may_span(points)
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        buffers = [None, pa.py_buffer(cuts * points.itemsize), pa.py_buffer(points)]
        stretches = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers)
        return stretches.dictionary_encode(), np.searchsorted(cuts, text_offsets)

    @cached_property
    def _own_ids(self) -> pa.ListArray:
        return pa.array([[n] for n in range(len(self._processor))], _IDS_TYPE)

    def _fallback(self, character: str) -> list[int]:
        ids = [
            self._processor.piece_to_id(f"<0x{byte:02X}>")
            for byte in character.encode()
        ]
        return ids if self._processor.is_byte(ids[0]) else [self._processor.unk_id()]

    def _ids_of(self, pieces: list[int], fallbacks: list[list[int]]) -> list[int]:
        known = len(self._own_ids)
        return [
            n
            for piece in pieces
            for n in ([piece] if piece < known else fallbacks[piece - known])
        ]


def _to_code_points(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1) // 4
    return np.frombuffer(content, np.uint32, offsets[-1]), offsets


def _merge_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Merge the consecutive lists between each two offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _smallest_k_indices(values: np.ndarray, wanted: int) -> np.ndarray:
    """The places of the lowest values, in ascending order of place. Ties go to the earlier one."""
    if len(values) <= wanted:
        return np.arange(len(values))
    contenders = np.flatnonzero(values <= np.partition(values, wanted)[wanted])
    return np.sort(contenders[np.argsort(values[contenders], kind="stable")[:wanted]])
