"""SQL builders for string expressions. See ``cells`` for faster variants to run on every row."""

from rollbook.functions.sql import quoted

# Characters with the Unicode White_Space property. By default, Spark trims only the ASCII space.
WHITESPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {quoted(WHITESPACE)})"


def fold(text: str) -> str:
    """Trim and lowercase the text, for comparisons that ignore case and surrounding whitespace."""
    return f"lower({strip(text)})"


def not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return f"(trim(LEADING {quoted(WHITESPACE)} FROM {text}) != '')"


def email_domain(email: str) -> str:
    """Extract the lowercased text after the first ``@``, up to any second; empty if no ``@``."""
    # Unlike split_part, this avoids compiling a regex for each row.
    domain = f"substring_index(substring_index({email} || '@', '@', 2), '@', -1)"
    return f"lower({domain})"
