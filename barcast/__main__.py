"""Entry point for `python -m barcast`."""

from barcast.cli import main

if __name__ == "__main__":
    main()
