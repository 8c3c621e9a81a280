"""The ``footfall`` command-line interface."""
