from courseshelf.cli import main

main()
