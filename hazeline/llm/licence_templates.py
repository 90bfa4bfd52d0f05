"""Notice templates used to detect common licences."""

# A (label, notice text) pair. Braces mark the key phrases required for a match.
# A standalone underscore is a single-word wildcard.
Template = tuple[str, str]

# Short phrases that match regardless of the surrounding text.
BASE_PHRASES: tuple[Template, ...] = (
    ("cc-by", "{cc by}"),
    ("gpl", "{general public license}"),
    ("reserved", "{all rights reserved}"),
)

# SPDX short identifiers as declared in source files, keyed by label.
_SPDX_IDS = {
    "agpl": "AGPL",
    "apache-2.0": "Apache-2.0",
    "bsd": "BSD _ Clause",
    "bsl-1.0": "BSL-1.0",
    "epl": "EPL",
    "gpl": "GPL",
    "gpl-2.0": "GPL-2.0",
    "gpl-3.0": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2.0": "MPL-2.0",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}
# Creative Commons conditions beyond attribution, mapped from abbreviation to full name.
_CC_CONDITIONS = {
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
    "NC-ND": "NonCommercial-NoDerivatives",
    "NC-SA": "NonCommercial-ShareAlike",
}

NOTICES: tuple[Template, ...] = (
    ("agpl", "under the terms of the {GNU Affero General Public License}"),
    ("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    ("artistic", "under the {terms} of the {Artistic License}"),
    (
        "bsd",
        "{Redistribution} and use in {source} and {binary forms}, with or without modification, "
        "are {permitted} provided that the following conditions are met",
    ),
    ("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    (
        "cc-by",
        "licensed under a {Creative Commons Attribution} _ _ International License",
    ),
    ("cc0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    (
        "cddl",
        "subject to the terms of the {Common Development} and {Distribution License}",
    ),
    ("epl", "made available under the terms of the {Eclipse Public License}"),
    ("eupl", "Licensed under the {European Union Public Licence}"),
    ("gfdl", "under the terms of the {GNU Free Documentation License}"),
    ("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    (
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    ("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    (
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    (
        "isc",
        "{Permission} to use, copy, modify, and/or {distribute} this software for any purpose "
        "with or {without fee} is {hereby granted}",
    ),
    ("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    ("mit", "Released under the {MIT License}"),
    (
        "mit",
        "{Permission} is {hereby granted}, {free} of {charge}, to any person obtaining a copy of "
        "this software and {associated documentation files}",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, _ {2.0}",
    ),
    ("odbl", "made available under the {Open Database License}"),
    ("ofl", "This Font Software is licensed under the {SIL Open Font License}"),
    (
        "unlicense",
        "This is free and {unencumbered software} released into the {public domain}",
    ),
    (
        "zlib",
        "The {origin} of this {software must not} be {misrepresented}; you must not claim that you "
        "wrote the original software",
    ),
    *(
        (label, f"{{SPDX}}-License-Identifier: {{{name}}}")
        for label, name in _SPDX_IDS.items()
    ),
    *(
        (f"cc-by-{abbreviation.lower()}", template_text)
        for abbreviation, full_name in _CC_CONDITIONS.items()
        for template_text in (
            f"Licensed under {{CC BY-{abbreviation}}} 4.0",
            f"licensed under a {{Creative Commons Attribution-{full_name}}}",
        )
    ),
)

# Stop words, too common to be worth indexing. Outside key phrases they are single-word wildcards.
FUNCTION_WORDS = tuple("a and are as be for in is of or that the this to with".split())
