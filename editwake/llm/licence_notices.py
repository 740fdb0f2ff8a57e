"""Notice templates for common licences and the training examples generated from them."""

UNKNOWN = "unknown"

# Licence names and aliases, by family.
LICENCE_NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"],
    "apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0"],
    "bsd": ["BSD 3-Clause", "BSD 2-Clause", "BSD License", "BSD-style license"],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "CC BY license",
        "Creative Commons Attribution",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "mit": ["MIT License", "MIT Licence"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "proprietary": [],
    "public-domain": ["CC0 1.0", "Creative Commons Zero", "the Unlicense"],
}

# Sentences from standard licence notices, by family.
NOTICES = {
    "apache": ["You may not use this file except in compliance with the License."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "proprietary": [
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "Released into the public domain.",
        "Dedicated to the public domain.",
    ],
}

# Format strings with a placeholder for the licence name.
_NOTICE_FORMATS = [
    "{}",
    "Licensed under the {}.",
    "Licensed under {} 4.0.",
    "Released under the {}.",
    "This work is licensed under a {} 4.0 International License.",
    "This work is licensed under the {}, version 3.",
    "You can redistribute it and/or modify it under the terms of the {}.",
    "Copyright the authors. Distributed under the {}, version 2.",
    "SPDX-License-Identifier: {}",
]

# Sentences that share vocabulary with notices but do not name a licence.
_HARD_NEGATIVES = [
    "",
    "A driving license is required for all rights of way.",
    "The general public may use the commons.",
    "All seats are reserved by the public.",
    "Permission is granted to the person in charge.",
    "Apache helicopters, a gnu and a creative student at MIT.",
    "Version 2.0 was released under pressure, and 3.0 and 4.0 followed.",
    "The domain of this function is free of zero.",
]


def get_family_templates(family: str) -> list[str]:
    """Return a family's templates. A paragraph must match one for the family to be confirmed."""
    return [*LICENCE_NAMES.get(family, []), *NOTICES.get(family, [])]


def examples() -> list[tuple[str, str]]:
    """Return (paragraph, family) training examples, including notices for unknown licences."""
    labelled_names = [
        (name, family) for family, names in LICENCE_NAMES.items() for name in names
    ]
    labelled_names += [
        (name, UNKNOWN) for name in ("Other", "Other License", "Other Public License")
    ]
    formatted = [
        (fmt.format(name), family)
        for name, family in labelled_names
        for fmt in _NOTICE_FORMATS
    ]
    verbatim = [
        (notice, family) for family, notices in NOTICES.items() for notice in notices
    ]
    # Fixed sentences have no format variants, so oversample them to weigh about as much as a name.
    return formatted + (verbatim + [(text, UNKNOWN) for text in _HARD_NEGATIVES]) * (
        len(_NOTICE_FORMATS) // 2
    )
