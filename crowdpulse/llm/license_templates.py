"""Templates for the license names and standard notices detected by the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license's text and the required key phrases that distinguish it from similar licenses.

    A template with no key phrases is a license name and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


LICENSE_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# GNU and Creative Commons variants, mapping each label to its distinguishing words.
_GNU = {"gpl": "GNU", "lgpl": "GNU Lesser", "agpl": "GNU Affero"}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    *LICENSE_NAMES,
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        Template(label, f"SPDX-License-Identifier: {label}")
        for label in ("mit", "apache", "bsd", "isc", "mpl", "unlicense", *_GNU)
    ),
    *(
        Template(label, f"{label} {major}.0")
        for label in _CREATIVE_COMMONS
        for major in (3, 4)
    ),
    *(
        Template(
            label,
            f"This work is licensed under a Creative Commons {terms} 4.0 International License.",
            (f"Creative Commons {terms} 4.0",),
        )
        for label, terms in _CREATIVE_COMMONS.items()
    ),
    *(
        Template(
            label,
            "This program is free software: you can redistribute it and/or modify it under the"
            f" terms of the {name} General Public License as published by the Free Software"
            " Foundation",
            (f"{name} General Public",),
        )
        for label, name in _GNU.items()
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        ("Apache", "in compliance with"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Source Code Form", "Mozilla"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered", "public domain"),
    ),
)
