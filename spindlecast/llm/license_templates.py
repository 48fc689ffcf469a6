"""License notice templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. Licenses in a ``family`` have near-identical notices."""

    license: str
    family: str
    text: str


# Creative Commons license codes and their full names.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The GNU licenses with their full names and published versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}

# One-line declarations, and the opening words of each license's standard notice.
_NOTICES = {
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "Apache-2.0": (
        "under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL-2.0": ("is subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "all-rights-reserved": ("All rights reserved",),
}


def get_standard_templates() -> list[Template]:
    """Return templates for common software and content licenses, using SPDX ids where possible."""
    templates = [
        Template(name, name, text) for name, texts in _NOTICES.items() for text in texts
    ]
    for code, (title, versions) in _GNU_LICENSES.items():
        for version in versions:
            texts = (
                f"the {title}, version {version}",
                f"under the terms of the {title} as published by the Free Software Foundation, "
                f"either version {version} of the License",
            )
            templates += [
                Template(f"{code}-{float(version)}", "GNU", text) for text in texts
            ]
    for code, title in _CREATIVE_COMMONS_TERMS.items():
        for version in ("3.0", "4.0"):
            texts = (f"CC {code} {version}", f"Creative Commons {title} {version}")
            templates += [
                Template(f"CC-{code}-{version}", "CC", text) for text in texts
            ]
    return templates
