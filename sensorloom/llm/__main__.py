"""Entry point for running the text operators with ``python -m sensorloom.llm``."""

from sensorloom.llm.cli import main

if __name__ == "__main__":
    main()
