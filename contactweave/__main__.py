from contactweave.cli import main

main()
