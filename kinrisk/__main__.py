"""Entry point for ``python -m kinrisk``. See :mod:`kinrisk.cli`."""

from kinrisk.cli import main

if __name__ == "__main__":
    main()
