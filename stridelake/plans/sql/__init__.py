"""What the plans compute, stated in DuckDB SQL over the input tables. The tests compare the two.

In a statement, ``{{name}}`` stands for the result of ``name.sql``. Statements that clean results
start from ``{{arrivals}}``; ``{{name over other}}`` has them start from ``other.sql`` instead.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: over (\w+))?\}\}")


def has_statement(name: str) -> bool:
    """Whether there is a statement of this name."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def render_statement(name: str) -> str:
    """The named statement, after a WITH clause that defines each result it includes once."""
    included: dict[str, str] = {}

    def expand(name: str, arrivals: str) -> str:
        text = (
            files(__name__)
            .joinpath(f"{arrivals if name == 'arrivals' else name}.sql")
            .read_text(encoding="utf-8")
        )
        return _INCLUDE_PATTERN.sub(
            lambda found: include(found[1], found[2] or arrivals), text
        )

    def include(name: str, arrivals: str) -> str:
        alias = f"{name}_of_{arrivals}"
        if alias not in included:
            included[alias] = expand(name, arrivals)
        return alias

    result = include(name, "arrivals")
    definitions = ",\n".join(
        f"{alias} AS (\n{text})" for alias, text in included.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {result}"
