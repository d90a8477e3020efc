from coinshoal.cli import main

main()
