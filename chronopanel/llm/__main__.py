"""`python -m chronopanel.llm`: the corpus queries as commands."""

from chronopanel.cli import discover_commands, main
from chronopanel.llm import queries

if __name__ == "__main__":
    main(commands=discover_commands(queries))
