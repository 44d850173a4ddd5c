"""Default templates for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """Licence text to match. ``tolerance`` is the allowed word edits as a fraction of its words."""

    label: str
    text: str
    tolerance: float = 0.0


# Names of the most common licences. Exact match only.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Phrases that identify a version, a variant or the absence of a licence. Exact match only.
VARIANT_TEMPLATES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The opening of each licence's standard notice. Fuzzy matched, as authors often make small edits.
_NOTICE_TEXTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction"
    ),
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation"
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation"
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted"
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain",
}
NOTICE_TEMPLATES = tuple(
    Template(label, text, 0.2) for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = NAME_TEMPLATES + VARIANT_TEMPLATES + NOTICE_TEMPLATES
