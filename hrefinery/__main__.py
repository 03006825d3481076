from hrefinery.cli import main

main()
