"""Templates for detecting common licenses: their standard notices and abridged license texts."""

_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list"
    " of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright"
    " notice, this list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution. {endorsement} This software is provided by the copyright holders and"
    " contributors as is and any express or implied warranties, including, but not limited to, the implied warranties"
    " of merchantability and fitness for a particular purpose are disclaimed."
)
_NON_ENDORSEMENT_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission."
)


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the GNU {name} Public License, version {version}.",
        f"GNU {name} Public License Version {version}. Everyone is permitted to copy and distribute verbatim copies of"
        " this license document, but changing it is not allowed.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        f" Public License as published by the Free Software Foundation, either version {version} of the License, or (at"
        " your option) any later version. This program is distributed in the hope that it will be useful, but without"
        " any warranty; without even the implied warranty of merchantability or fitness for a particular purpose.",
    )


def _creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


# Keyed by SPDX identifier.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu_templates("Affero General", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. Unless required by applicable law or agreed to in writing, software distributed under the"
        " License is distributed on an as is basis, without warranties or conditions of any kind, either express or"
        " implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_TEXT.format(endorsement=""),
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD_TEXT.format(endorsement=_NON_ENDORSEMENT_CLAUSE),
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": (
        "Dedicated to the public domain under Creative Commons CC0 1.0 Universal.",
    ),
    "GPL-2.0": _gnu_templates("General", "2"),
    "GPL-3.0": _gnu_templates("General", "3"),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": _gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_templates("Lesser General", "3"),
    "LicenseRef-Proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying or distribution of this file is strictly prohibited.",
    ),
    "MIT": (
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,"
        " and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The"
        " above copyright notice and this permission notice shall be included in all copies or substantial portions of"
        " the Software. The Software is provided as is, without warranty of any kind, express or implied.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software, for any purpose, commercial or non-commercial.",
    ),
}
