from galeforce.cli import main

main()
