"""Templates for the names, notices and texts of common licenses, in ``template_automaton`` markup."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license template. ``kind`` is the match type: ``name``, ``notice`` or ``text``."""

    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>> {markup} <<endOptional>>"


_HOLDER = '<<var;name="holder";words="1,12">>'
_VERSION = '<<var;name="version";words="1,2">>'
_WORK = '<<var;name="work";words="1,2">>'

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the {_WORK}), to deal in the {_WORK} without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the {_WORK}, and to permit persons to whom the
{_WORK} is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice {_optional("(including the next paragraph)")} shall be included in all copies
or substantial portions of the {_optional("Software")}"""

_ISC = f"""Permission to use, copy, modify, and {_optional("or")} distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies."""

_BSD_TERMS = f"""Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: {_optional("1.")} Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. {_optional("2.")} Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_optional("3.")} Neither the name of {_HOLDER} nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS"'

_APACHE = f"""Licensed under the Apache License, {_optional("Version")} 2.0 <<beginOptional>>
(the "License"); you may not use this {_WORK} except in compliance with the License <<endOptional>>
"""

_MOZILLA = f"""This Source Code {_optional("Form")} is subject to the terms of the Mozilla Public
License, v. 2.0."""


def _gnu_notice(name: str) -> str:
    return f"""under {_optional("the terms of")} the GNU {name} Public License
    {_optional("as published by the Free Software Foundation")}
    {_optional(f"either version {_VERSION} of the License")}
    {_optional("or (at your option) any later version")}"""


def _creative_commons(terms: str) -> list[Template]:
    """Build CC notice templates. The version is required so BY cannot match a prefix of BY-NC."""
    names = {
        "by": "Attribution",
        "nc": "NonCommercial",
        "nd": "NoDerivatives",
        "sa": "ShareAlike",
    }
    full_name = " ".join(names[term] for term in terms.split("-"))
    return [
        Template(
            f"cc-{terms}", "notice", f"{_optional('licensed under')} {name} {version}"
        )
        for name in (f"CC {terms}", f"{_optional('a')} Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ]


LICENSE_TEMPLATES = (
    Template("mit", "name", "MIT License"),
    Template("apache", "name", "Apache License"),
    Template("gpl", "name", "General Public License"),
    Template("mit", "notice", f"under {_optional('the terms of')} the MIT License"),
    Template("apache-2.0", "notice", _APACHE),
    Template("gpl", "notice", _gnu_notice("General")),
    Template("lgpl", "notice", _gnu_notice("Lesser General")),
    Template("agpl", "notice", _gnu_notice("Affero General")),
    Template("mpl-2.0", "notice", _MOZILLA),
    Template("cc0", "notice", f"CC0 1.0 {_optional('Universal')}"),
    *(
        template
        for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
        for template in _creative_commons(terms)
    ),
    Template(
        "reserved", "notice", f"{_optional(f'Copyright {_HOLDER}')} All rights reserved"
    ),
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause", "text", f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    Template(
        "unlicense",
        "text",
        "free and unencumbered software released into the public domain",
    ),
)
