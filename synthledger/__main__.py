from synthledger.cli import main

main()
