"""Lets ``python -m lurescope.llm`` and ``spark-submit`` start the corpus commands."""

from lurescope.llm.cli import main

if __name__ == "__main__":
    main()
