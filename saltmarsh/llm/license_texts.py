"""Known licence texts and notices, by SPDX identifier.

Long licences lie in ``license_files``, one file for each identifier. A text that serves "only this
version" and "or any later one" alike has the identifier of the former.
"""

from __future__ import annotations

from importlib.resources import files

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# What may stand above a licence that has no title of its own.
_TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "Expat License"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)", "0BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "2-Clause BSD License", "The 2-Clause BSD License",
                     "Simplified BSD License", 'BSD 2-Clause "Simplified" License', "BSD License", "The BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "3-Clause BSD License", "The 3-Clause BSD License", "New BSD License",
                     "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License', "BSD License", "The BSD License"),
    "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License"),
    "Unlicense": ("The Unlicense", "Unlicense"),
    "OFL-1.1": tuple(
        f"This Font Software is licensed under the SIL Open Font License, Version 1.1.\nThis license is {what} below, and is also available with a FAQ at:\n{where}"
        for what in ("copied", "available") for where in ("http://scripts.sil.org/OFL", "https://openfontlicense.org")
    ),
}
_ADDRESSES = (
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA", "675 Mass Ave, Cambridge, MA 02139, USA", "<https://fsf.org/>", "",
)
# Wordings in use: the first of each group is that of the texts here, the others may stand for it.
_WORDINGS = {
    "MIT": (("AUTHORS OR COPYRIGHT HOLDERS", "AUTHORS OR COPYRIGHT HOLDER"), ("this permission notice shall", "this permission notice (including the next paragraph) shall")),
    "ISC": (("and/or distribute", "and distribute"), ("THE AUTHOR DISCLAIMS", "THE AUTHORS DISCLAIM", "ISC DISCLAIMS")),
    "BSD": (
        ("REGENTS AND CONTRIBUTORS", "COPYRIGHT HOLDERS AND CONTRIBUTORS", "AUTHOR AND CONTRIBUTORS", "AUTHORS AND CONTRIBUTORS"),
        ("REGENTS OR CONTRIBUTORS", "COPYRIGHT HOLDER OR CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS", "COPYRIGHT HOLDERS OR CONTRIBUTORS",
         "AUTHOR OR CONTRIBUTORS", "AUTHORS OR CONTRIBUTORS"),
    ),
    "GPL": (_ADDRESSES, ("GNU Lesser General", "GNU Library General"), ("licenses/why-not-lgpl", "philosophy/why-not-lgpl")),
    "LGPL": (_ADDRESSES,),
}
_END = "END OF TERMS AND CONDITIONS"


def _forms(name: str, text: str) -> list[tuple[str, str]]:
    """A licence in its usual wordings, with and without a title and the advice that follows its terms."""
    lines = [" ".join(line.split()) for line in text.splitlines()]
    text = "\n".join(lines)
    full = text.replace("51 Franklin St,", "51 Franklin Street,").replace("Boston MA", "Boston, MA")
    terms, end, _ = full.partition(_END)
    found = [text, full, terms, terms + end] if end else [text, full]
    for group in _WORDINGS.get(name.split("-")[0], ()):
        found = [form.replace(group[0], wording) for form in found for wording in group]
    found = [above + form for form in found for above in ("", *(f"{title}\n" for title in _TITLES.get(name, ())))]
    return [(name, form) for form in dict.fromkeys(found)]


def _long_texts() -> dict[str, str]:
    folder = files("saltmarsh.llm") / "license_files"
    return {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(folder.iterdir(), key=lambda f: f.name)}


def _bsd_texts(three: str) -> list[tuple[str, str]]:
    """The BSD licences of three and of two clauses, with numbered and other lists."""
    before, third = three.split("3. Neither")
    two = before + third[third.index("THIS SOFTWARE"):]
    plain = lambda text: text.replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")
    return [form for name, text in (("BSD-3-Clause", three), ("BSD-2-Clause", two)) for way in (text, plain(text)) for form in _forms(name, way)]


_LONG = _long_texts()

# (identifier, text) pairs: whole licences first, then the notices that name a licence in one line.
LICENSE_TEXTS = (
    *_forms("MIT", _MIT_GRANT),
    *_forms(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.\n"""
        + _ISC_WARRANTY,
    ),
    *_forms(
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n"
        + _ISC_WARRANTY,
    ),
    *_bsd_texts(_LONG["BSD-3-Clause"]),
    *(form for name, text in _LONG.items() if name != "BSD-3-Clause" for form in _forms(name, text)),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
)
