from surveywaves.cli import main

main()
