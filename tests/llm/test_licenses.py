"""The notices and copyright holders in these tests are fictitious."""

import re
from itertools import product

import pytest

from rollbook.llm import queries
from rollbook.llm.license_templates import (
    variable_region,
    either,
    load_templates,
    optional,
)
from rollbook.llm.licenses import TokenAutomaton, find_licenses
from rollbook.llm.words import normalized_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    column_values,
    documents,
    collect_sorted,
    read_sample_texts,
    write_tables,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MIT = """Copyright (c) 2031 Zoë Example & Sons

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software"""


def test_phrase_scan_matches_brute_force_search(spark, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC cc-BY cc_by écc by",
        "cc by " * 30_000,
        *read_sample_texts(data_dir),
    ]
    rows = collect_sorted(queries.license_scan(spark, write_tables(tmp_path, texts)))
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        matches = {
            start: label
            for phrase, label in PHRASES.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        first_and_last = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *first_and_last,
            ",".join(sorted({*matches.values()})),
        )
        assert {*matches.values()} <= {*row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_automaton_matches_equivalent_regex():
    nested_optional = optional(f"b {optional('c')} b")
    automaton = TokenAutomaton(
        f"x {nested_optional} {either('a', 'b c')} {variable_region('n', 3)} y"
    )
    pattern = re.compile("x(b(c)?b)?(a|bc).{1,2}y")
    for length in range(8):
        for middle in product("abc", repeat=length):
            letters = ["x", *middle, "y"]
            matches = automaton.places([letter.encode() for letter in letters])
            assert bool(matches) == bool(pattern.fullmatch("".join(letters)))


def test_unbounded_region_is_non_greedy():
    automaton = TokenAutomaton(
        'from <<var;name="who";original="me";match=".+">> with love'
    )
    words = b"from with love a b with love c with love".split()
    assert automaton.places(words) == [(0, 7, 3)]


def test_requires_mandatory_wording_but_ignores_formatting(spark):
    commented = "😀\n# " + MIT.upper().replace("\n", "\n# ")
    altered = [
        MIT.replace("free of charge", "for a fee"),
        MIT.replace("shall be", "shall not be"),
    ]
    licenses = column_values(
        find_licenses(documents(spark, [commented + ". End", *altered])), "licenses"
    )
    assert [match[2:5] for match in licenses[0]] == [(4, len(commented), "mit")]
    assert licenses[1:] == [[], []]
    assert 0.9 < licenses[0][0].score < 1


def test_identifies_licenses_from_notices(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0 (the License)": {"apache-2.0"},
        "Released under the MIT Licence.": {"mit"},
        "This is licensed under the GNU General Public License, version 3.": {
            "gpl",
            "gpl-3.0",
        },
        "Available under CC BY-NC-SA 4.0": {"cc-by", "cc-by-nc-sa-4.0"},
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
        "They studied at MIT and got a license under the sun.": set(),
    }
    licenses = column_values(find_licenses(documents(spark, notices)), "licenses")
    assert [{match.label for match in matches} for matches in licenses] == list(
        notices.values()
    )


@pytest.mark.parametrize(
    ("pattern", "same"),
    [
        (r"(a )?b( \(c\))?", "a?bc?"),
        (r"(?:a|b\s+c)[ -]+[ab]|", "((a|bc)[ab])?"),
        (r"a.+b|c,? .{0,4} c", "(a.+b|c.{0,2}c)"),
        (r"(a b )?.{1,5} b .{0,2}", "(ab)?.{1,3}b.?"),
    ],
)
def test_variable_region_accepts_words_matching_its_pattern(pattern, same):
    automaton = TokenAutomaton(f'x <<var;name="n";original="a";match="{pattern}">> y')
    for length in range(8):
        for middle in map("".join, product("abc", repeat=length)):
            matches = automaton.places([letter.encode() for letter in f"x{middle}y"])
            assert bool(matches) == bool(re.fullmatch(same, middle))


def test_wide_gap_uses_one_state_and_later_candidate_matches_after_better_one_expires():
    automaton = TokenAutomaton(
        '<<var;match=".{0,5000}">> free <<var;match=".{1,5000}">> use'
    )
    assert len(automaton.moves) == 5
    assert automaton.places([b"free", b"for"] * 50_000 + [b"use"]) == [
        (99_998, 100_001, 2)
    ]
    assert not automaton.places([b"free", *[b"for"] * 2501, b"use"])
    automaton = TokenAutomaton(f"{optional('very')} free {variable_region('n', 6)} use")
    assert automaton.places(normalized_words("very free a free b c use")) == [(3, 7, 2)]


def test_ignores_typographic_punctuation_except_in_strict_phrases(spark):
    typeset = (
        MIT.replace('"Software"', "“Software”")
        .replace("(c)", "©")
        .replace(" of ", "\xa0of ")
    )
    texts = [
        f"So: «{typeset}» it goes",
        "“All rights reserved”",
        "Released under CC0—always",
    ]
    mit, phrase, notice = column_values(
        find_licenses(documents(spark, texts)), "licenses"
    )
    num_words = len(normalized_words(typeset))
    assert [match[:5] for match in mit] == [
        (1, 1 + num_words, 5, 5 + len(typeset), "mit")
    ]
    assert (phrase, notice) == ([], [(0, 3, 0, 18, "cc0-1.0", 1.0)])


def test_loads_templates_from_directory(spark, tmp_path):
    with pytest.raises(ValueError):
        load_templates(str(tmp_path))
    (tmp_path / "Tea-1.0.template.txt").write_text(
        '<<var;name="copyright";original="Copyright <year>";match=".{0,5000}">> Buy '
        r'<<var;name="who";original="the author";match="the\s+authors?|.+ Ltd\.">> a “tea”.',
        "utf-8",
    )
    docs = documents(
        spark, ["(c) Zoë. Buy the authors a tea", "Buy A & B Ltd a tea", "Buy a tea"]
    )
    licenses = column_values(
        find_licenses(docs, load_templates(str(tmp_path))), "licenses"
    )
    assert [[match.label for match in matches] for matches in licenses] == [
        ["tea-1.0"]
    ] * 2 + [[]]


UNSUPPORTED_PATTERNS = (
    "(b",
    "b)",
    "b+",
    "[a-z]",
    "[^a]",
    r"\d",
    "(?=b)",
    "b{2}",
    "(a|b)" * 13,
)


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        optional("a"),
        *(f'a <<var;match="{pattern}">>' for pattern in UNSUPPORTED_PATTERNS),
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)
