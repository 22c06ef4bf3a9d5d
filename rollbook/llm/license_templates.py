"""Templates for common licenses and license notices, in SPDX template markup."""

from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Template markup and the label assigned to texts that match it.

    Typographic quotes, dashes, bullets and spaces are word delimiters, like their ASCII
    equivalents. A ``strict`` template instead treats every non-ASCII character as a letter.
    """

    label: str
    markup: str
    strict: bool = False


def load_templates(folder: str, suffix: str = ".template.txt") -> list[LicenseTemplate]:
    """Load templates from a local folder on the driver, labelling each by its file name."""
    files = sorted(Path(folder).glob(f"*{suffix}"))
    if not files:
        raise ValueError(f"no name in {folder} ends in {suffix}")
    return [
        LicenseTemplate(f.name.removesuffix(suffix).lower(), f.read_text("utf-8-sig"))
        for f in files
    ]


def optional(text: str) -> str:
    """Return markup for optional text."""
    return f"<<beginOptional>>{text}<<endOptional>>"


def either(*alternatives: str) -> str:
    """Return markup for a region that matches any one of the alternatives."""
    return f'<<var;name="wording";match="{"|".join(alternatives)}">>'


def variable_region(name: str, max_chars: int = 80) -> str:
    """Return markup for a placeholder that the licensor fills in."""
    return f'<<var;name="{name}";match=".{{1,{max_chars}}}">>'


# Phrases that indicate licensing terms anywhere in a text.
PHRASE_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY", strict=True),
    LicenseTemplate("gpl", "General Public License", strict=True),
    LicenseTemplate("reserved", "All rights reserved", strict=True),
)

_LICENSE = either("License", "Licence")
_SOFTWARE = either("Software", "Materials", "Work")
_LICENSED_UNDER = (
    f"{either('Licensed', 'Licenced', 'Released', 'Distributed', 'Published', 'Available')} under "
    f"{optional('the terms of')} {optional(either('the', 'a', 'an'))}"
)
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {optional("1.")} Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer.
    {optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_ENDORSEMENT = f"""
    {optional("3.")} Neither the name of {variable_region("holder")} nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior
    written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {variable_region("holder")} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED."""
_MIT = f"""
    {optional(f"Copyright {variable_region('holder')}")}
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons to whom the
    {_SOFTWARE} {either("is", "are")} furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    {optional("(including the next paragraph)")} shall be included in all copies or substantial
    portions of the {_SOFTWARE}."""
_ISC = f"""
    Permission to use, copy, modify, and{optional("/or")} distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""

# The grants and conditions of licenses that are usually quoted in full.
FULL_TEXT_TEMPLATES = (
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def _version_markup(version: str) -> str:
    return either(f"version {version}", f"v. {version}", f"v{version}", version)


def _gnu_markup(name: str, abbreviation: str, version: str) -> str:
    publisher = optional("as published by the Free Software Foundation")
    return (
        f"{optional('GNU')} {either(name, abbreviation)} {publisher} {optional('either')} "
        + (_version_markup(version))
    )


def _creative_commons_markup(terms: str, abbreviation: str) -> str:
    return f"{either(f'Creative Commons {terms}', f'CC {abbreviation}')} {_version_markup('4.0')}"


# Markup for each license's name as it appears in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "mit": f"MIT {_LICENSE}",
    "isc": f"ISC {_LICENSE}",
    "bsd-2-clause": either("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    "bsd-3-clause": either("BSD 3-Clause", "3-Clause BSD", "New BSD"),
    "apache-2.0": f"Apache {optional('Software')} {optional(_LICENSE)} {_version_markup('2.0')}",
    "mpl-2.0": f"{either('Mozilla Public License', 'MPL')} {_version_markup('2.0')}",
    "gpl-2.0": _gnu_markup("General Public License", "GPL", "2"),
    "gpl-3.0": _gnu_markup("General Public License", "GPL", "3"),
    "lgpl-2.1": _gnu_markup("Lesser General Public License", "LGPL", "2.1"),
    "lgpl-3.0": _gnu_markup("Lesser General Public License", "LGPL", "3"),
    "agpl-3.0": _gnu_markup("Affero General Public License", "AGPL", "3"),
    "cc0-1.0": f"{optional('Creative Commons')} CC0 {optional('1.0')}",
    "cc-by-4.0": _creative_commons_markup("Attribution", "BY"),
    "cc-by-sa-4.0": _creative_commons_markup("Attribution-ShareAlike", "BY-SA"),
    "cc-by-nd-4.0": _creative_commons_markup("Attribution-NoDerivatives", "BY-ND"),
    "cc-by-nc-4.0": _creative_commons_markup("Attribution-NonCommercial", "BY-NC"),
    "cc-by-nc-sa-4.0": _creative_commons_markup(
        "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"
    ),
    "cc-by-nc-nd-4.0": _creative_commons_markup(
        "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"
    ),
}

TEMPLATES = (
    *PHRASE_TEMPLATES,
    *FULL_TEXT_TEMPLATES,
    *(
        LicenseTemplate(label, f"{_LICENSED_UNDER} {name}")
        for label, name in LICENSE_NAMES.items()
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in LICENSE_NAMES
    ),
)
