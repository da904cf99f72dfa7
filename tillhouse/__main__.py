from tillhouse.cli import main

main()
