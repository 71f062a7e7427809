from hostmart.cli import main

main()
