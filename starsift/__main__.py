from starsift.cli import main

main()
