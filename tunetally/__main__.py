from tunetally.cli import main

main()
