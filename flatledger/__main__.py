from flatledger.cli import main

main()
