from tallybook.llm.cli import main

main()
