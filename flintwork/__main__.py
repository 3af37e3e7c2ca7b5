from flintwork.cli import main

main()
