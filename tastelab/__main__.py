from tastelab.cli import main

main()
