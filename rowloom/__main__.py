from rowloom.cli import main

main()
