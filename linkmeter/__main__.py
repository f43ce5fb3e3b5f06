from linkmeter.cli import main

main()
