"""Default phrases and templates for the license scan, as (label, text) pairs."""

# Phrases that identify a license when their words appear consecutively.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# The phrases above, plus titles, identifiers and opening sentences of common license notices.
TEMPLATES = (
    *PHRASES,
    ("agpl", "GNU Affero General Public License"),
    ("agpl", "SPDX-License-Identifier: AGPL"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("apache", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "Commons Attribution-NonCommercial 4.0"),
    ("cc-by-nc-nd", "CC BY-NC-ND"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("cc-by-nc-sa", "CC BY-NC-SA"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "SPDX-License-Identifier: LGPL"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl", "SPDX-License-Identifier: MPL"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
