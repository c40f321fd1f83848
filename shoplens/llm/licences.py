"""Licence notices by their sentences: known sentences get identifiers, and a licence is recognised where
its identifiers appear in the order that one of its rules asks for."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.text import id_and_text, map_texts

#: Licence identifier to the names under which notices mention it, normalised.
NAMED = {
    "MIT": ["mit license", "mit licence"],
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0 license"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl version 3", "gpl v3", "gplv3"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl version 2", "gpl v2", "gplv2"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl v3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl v3"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license 2.0", "mozilla public license v. 2.0"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "ISC": ["isc license"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1.0", "creative commons zero 1.0"],
} | {
    f"CC-{kind.upper().replace(' ', '-')}-{version}": [f"cc {kind} {version}", f"cc {kind} {version} license"]
    for kind in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
    for version in ("2.0", "3.0", "4.0")
}
#: How a notice names its licence.
GRANTS = re.compile(
    r"(?:(?:this|the) (?:work|text|file|project|software|program|document|article|content|code|source code|material|page) is )?"
    r"(?:licensed|released|distributed|published|available|provided|made available) under (?:the )?(?:terms of the )?"
    r"|(?:the )?[a-z0-9]+ licenses this file to you under (?:the )?"
    r"|this source code form is subject to the terms of the "
)
#: Sentences of full licence texts, normalised.
SENTENCES = {
    "mit.grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit.notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc.grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd.grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd.source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd.binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd.names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache.comply": "you may not use this file except in compliance with the license",
    "gpl.free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2.free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
}
#: Ordered rules over full texts; notices that name a licence are rules of one sentence.
RULES: list[tuple[str, tuple[str, ...]]] = [
    ("MIT", ("mit.grant", "mit.notice")),
    ("ISC", ("isc.grant",)),
    ("BSD-3-Clause", ("bsd.grant", "bsd.source", "bsd.binary", "bsd.names")),
    ("BSD-2-Clause", ("bsd.grant", "bsd.source", "bsd.binary")),
    ("Apache-2.0", ("name:Apache-2.0", "apache.comply")),
    ("GPL-3.0", ("gpl.free",)),
    ("GPL-2.0", ("gpl2.free",)),
    *((licence, (f"name:{licence}",)) for licence in NAMED),
]
#: Unknown sentences that may stand between two sentences of a rule.
GAP = 6
WORTH = re.compile(r"licen[sc]e|permission|redistribution|free software|unlicense|spdx", re.I)
#: A tag and its expression, such as "(MIT OR Apache-2.0)". It ends with its line, whatever follows.
SPDX = re.compile(r"SPDX-License-Identifier:?[ \t]*(\(*[a-z0-9.+-]+\)*(?:[ \t]+(?:and|or|with)[ \t]+\(*[a-z0-9.+-]+\)*)*)", re.I)
#: Known sentences may have colons, semicolons or "v." inside, and so consist of up to so many parts.
PARTS = 3
SENTENCE = re.compile(r"(?:[^.!?:;\n]|[.!?:;](?!\s|$)|\n(?!\s*\n))+")
FOUND = "doc_id long, licence string, start int, end int, sentence_ids array<string>"
_BY_TEXT = {text: key for key, text in SENTENCES.items()}
_BY_NAME = {name: key for key, names in NAMED.items() for name in names}
_BY_KEY = {key.lower(): key for key in NAMED}
#: First words of known sentences and of notices that name a licence.
_OPENINGS = {text.split()[0] for text in SENTENCES.values()} | set("this the licensed released distributed published available provided made".split())
_WORD = re.compile(r"[A-Za-z0-9.]*[A-Za-z0-9]")


def normalise(sentence: str) -> str:
    return re.sub(r"[^a-z0-9.]+", " ", sentence.lower()).strip(" .")


def identify(sentence: str) -> str | None:
    """The identifier of a normalised sentence."""
    if sentence in _BY_TEXT:
        return _BY_TEXT[sentence]
    if (m := GRANTS.match(sentence)) and (name := _BY_NAME.get(re.sub(r" the licen[sc]e$", "", sentence[m.end() :]))):
        return f"name:{name}"
    return None


def tags(text: str) -> list[tuple[int, int, str]]:
    """(start, end, identifier) of the licences that SPDX tags name; each reaches from its tag to its own name."""
    out = []
    for m in SPDX.finditer(text):
        for x in re.finditer(r"[A-Za-z0-9.+-]+", m[1]):
            if key := _BY_KEY.get(re.sub(r"(-only|-or-later|\+)$", "", x[0].lower().rstrip("."))):
                out.append((m.start(), m.start(1) + x.start() + len(x[0].rstrip(".")), f"name:{key}"))
    return out


def known_sentences(text: str) -> list[tuple[int, int, int, str]]:
    """(number of the sentence, start, end, identifier). A heading or prose without a full stop may run into
    a notice, so each line of a sentence may also begin one; a notice of one line may end with it."""
    parts = [m.span() for m in SENTENCE.finditer(text)]
    begins = [begin for begin, _ in parts]
    out = [(bisect_right(begins, start) - 1, start, end, key) for start, end, key in tags(text)]
    for number, (begin, end) in enumerate(parts):
        done = begin
        for start in (begin, *(x.end() for x in re.compile(r"\n").finditer(text, begin, end))):
            word = _WORD.search(text, start, end)
            if start < done or not word or word[0].lower() not in _OPENINGS:
                continue
            line = text.find("\n", word.end(), end)
            for stop in (end, line, *(e for _, e in parts[number + 1 : number + PARTS])):
                if stop > 0 and (key := identify(normalise(text[start:stop]))):
                    out.append((number, start, stop, key))
                    done = stop
                    break
    return sorted(out)


def match(text: str) -> list[tuple[str, int, int, list[str]]]:
    """(licence, start, end, sentence identifiers), longest rules first; no sentence serves two licences."""
    found = known_sentences(text) if WORTH.search(text) else []
    out, used = [], set()
    places: dict[str, list[int]] = {}
    for at, sentence in enumerate(found):
        places.setdefault(sentence[3], []).append(at)
    for licence, rule in sorted(RULES, key=lambda r: -len(r[1])):
        for first in places.get(rule[0], ()):
            picked = [first] if first not in used else []
            for key in rule[1:] if picked else ():
                at = picked[-1] + 1
                near = found[picked[-1]][0] + GAP + 1
                while at < len(found) and found[at][0] <= near and (found[at][3] != key or at in used):
                    at += 1
                if at == len(found) or found[at][0] > near:
                    break
                picked.append(at)
            if len(picked) == len(rule):
                used.update(picked)
                out.append((licence, found[first][1], found[picked[-1]][2], list(rule)))
    return sorted(out, key=lambda x: (x[1], x[0]))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: document, licence, span in code points and the sentences that show it.
    Documents without one, null and empty texts included, give no row; repeated rows repeat theirs."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, *m) for d, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for m in match(t)]
            types = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.string()))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "licence", "start", "end", "sentence_ids"])

    return map_texts(id_and_text(docs, id_col, text_col), work, FOUND)
