from callweave.cli import main

main()
