"""License and rights notices in texts, found by ordered signature rules.

A rule is a pattern over lower-case words with a keyword, a label and a
priority.  A text is searched only around the keywords that it holds, and there
only with the rules of that keyword.  Detections overlap (a license's name lies
inside the sentence that grants it); one that lies within another of higher
priority, or within a longer one of the same priority, is dropped.  Base rules
are counted in full and keep their labels.

Everything is a column expression on the text itself: rows are never shuffled,
and the work on a text grows with its length and its keywords only.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

#: Label, keyword (a word of every match) and name of each license, as a pattern over words.
LICENSES = r"""
apache-2.0    apache     apache(?: software)?(?: license| licence)?(?: version)?(?: v)? v?2(?: 0)?
apache-1.1    apache     apache(?: software)?(?: license| licence)?(?: version)?(?: v)? v?1 1
apache        apache     apache(?: software)? licen[cs]e
mit           mit        mit(?: x11)?(?: open source)? licen[cs]e
mit-0         mit        mit 0| mit no attribution
bsd-2-clause  bsd        bsd 2 clause|bsd simplified|simplified bsd
bsd-3-clause  bsd        bsd 3 clause|bsd new|new bsd|modified bsd
bsd-4-clause  bsd        bsd 4 clause|original bsd
bsd           bsd        bsd(?: style)? licen[cs]e
agpl-3.0      affero     (?:gnu )?affero general public licen[cs]e(?:(?: version)?(?: v)? v?3)?
agpl-3.0      agpl       agpl(?: ?v?3)?(?: 0)?
lgpl-2.1      lesser     (?:gnu )?lesser general public licen[cs]e(?: version)?(?: v)? v?2 1
lgpl-3.0      lesser     (?:gnu )?lesser general public licen[cs]e(?: version)?(?: v)? v?3
lgpl          lesser     (?:gnu )?lesser general public licen[cs]e
lgpl          lgpl       lgpl(?: ?v?[23])?(?: [01])?
gpl-2.0       public     (?:gnu )?general public licen[cs]e(?: version)?(?: v)? v?2
gpl-3.0       public     (?:gnu )?general public licen[cs]e(?: version)?(?: v)? v?3
gpl-2.0       gpl        (?:gnu )?gpl(?: version)? v?2(?: 0)?
gpl-3.0       gpl        (?:gnu )?gpl(?: version)? v?3(?: 0)?
gpl           gpl        (?:gnu )?gpl
gfdl          gnu        gnu free documentation licen[cs]e
gfdl          gfdl       gfdl(?: 1 [123])?
mpl-1.1       mozilla    mozilla public licen[cs]e(?: version)?(?: v)? v?1 1
mpl-2.0       mozilla    mozilla public licen[cs]e(?: version)?(?: v)? v?2(?: 0)?
mpl           mozilla    mozilla public licen[cs]e
epl-1.0       eclipse    eclipse public licen[cs]e(?: version)?(?: v)? v?1(?: 0)?
epl-2.0       eclipse    eclipse public licen[cs]e(?: version)?(?: v)? v?2(?: 0)?
epl           eclipse    eclipse public licen[cs]e
cddl          cddl       cddl(?: 1 [01])?
cddl          common     common development and distribution licen[cs]e
cpl           common     common public licen[cs]e
eupl          union      european union public licen[cs]e
eupl          eupl       eupl(?: 1 [12])?
artistic-2.0  artistic   (?:perl )?artistic licen[cs]e(?: version)? 2(?: 0)?
artistic      artistic   (?:perl )?artistic licen[cs]e
isc           isc        isc licen[cs]e
zlib          zlib       zlib(?: libpng)? licen[cs]e
boost         boost      boost software licen[cs]e
unlicense     unlicense  unlicense
wtfpl         wtfpl      wtfpl
python        python     python software foundation licen[cs]e
postgresql    postgresql postgresql licen[cs]e
openssl       openssl    openssl licen[cs]e
php           php        php licen[cs]e
ruby          ruby       ruby licen[cs]e
vim           vim        vim licen[cs]e
ofl           sil        sil open font licen[cs]e
odbl          database   open database licen[cs]e
odbl          odbl       odbl(?: 1 0)?
pddl          pddl       pddl(?: 1 0)?
ogl           government open government licen[cs]e(?: v)?(?: [123])?(?: 0)?
cc0           cc0        (?:creative commons )?cc0(?: 1 0)?
cc0           zero       creative commons zero
cc-by-sa      cc         cc by sa(?: [1-4] [05])?
cc-by-nd      cc         cc by nd(?: [1-4] [05])?
cc-by-nc      cc         cc by nc(?: [1-4] [05])?
cc-by-nc-sa   cc         cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd   cc         cc by nc nd(?: [1-4] [05])?
cc-by-sa      commons    creative commons attribution share ?alike
cc-by-nd      commons    creative commons attribution no ?deriv(?:s|atives)
cc-by-nc      commons    creative commons attribution non ?commercial
cc-by-nc-sa   commons    creative commons attribution non ?commercial share ?alike
cc-by-nc-nd   commons    creative commons attribution non ?commercial no ?deriv(?:s|atives)
cc-by         commons    creative commons attribution
cc            commons    creative commons
"""

#: How a license is named: priority, text before the name and text after it.
FORMS = [
    (3, r"spdx licen[cs]e identifier (?:", r")(?: only| or later)?"),
    (2, r"(?:licen[cs]ed|released|distributed|available|published|shared|provided|covered|used) (?:only )?(?:under|by)"
        r"(?: the| a| an)?(?: terms of(?: the)?)? (?:", r")(?: licen[cs]e)?"),
    (2, r"(?:this (?:work|text|page|article|content|file|program|software|document) is|all content is) (?:under )?"
        r"(?:the |a )?(?:", r")(?: licen[cs]e)?"),
    (1, r"(?:", r")(?: (?:international|unported))?(?: licen[cs]e)?"),
]

#: Sentences that stand for a license or a claim without naming it: label, keyword, priority, pattern.
SENTENCES = r"""
mit            hereby         2 permission is hereby granted free of charge
isc            hereby         2 permission to use copy modify and or distribute this software
bsd            redistribution 2 redistribution and use in source and binary forms
gpl            redistribute   2 you can redistribute it and or modify it
public-domain  domain         1 (?:in|into|to) the public domain
public-domain  domain         2 (?:released|dedicated|placed)(?: in| into| to) the public domain
copyright      copyright      1 copyright(?: c)?(?: (?:19|20)[0-9][0-9])+(?: [0-9]{4})?
copyright      copyrighted    1 copyrighted (?:material|work|content)
reserved       reserved       2 copyright(?: [^ ]+){0,6} all rights reserved
reserved       reserved       1 some rights reserved
no-reuse       permission     2 (?:reproduction|reuse|use|copying|distribution) without(?: (?:prior|written|express))* permission
no-reuse       permission     1 (?:reprinted|reproduced|used) (?:with|by) permission
no-reuse       prohibited     2 (?:reproduction|copying|redistribution|distribution)(?: [^ ]+){0,4} (?:is )?(?:strictly )?prohibited
proprietary    proprietary    1 (?:confidential and proprietary|proprietary and confidential)
patent         patent         1 patent(?:s)? pending
trademark      trademark      1 (?:is a )?registered trademark of
"""

#: Phrases whose places are counted in full; their labels always stay.
BASE = {"cc by": ("cc-by", "cc"), "general public license": ("gpl", "public"),
        "all rights reserved": ("reserved", "reserved")}

CONFIDENCE = {1: 0.6, 2: 0.9, 3: 1.0}
BEFORE, AFTER = 16, 16  # words around a keyword that its rules see
#: After lower-casing, so A-Z is left out with the signs.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    label: str
    keyword: str
    priority: int
    pattern: str
    base: bool = False


def rules() -> list[Rule]:
    """All rules: every license in every form, the sentences, and the base phrases."""
    found = [Rule(label, keyword, 1, phrase, base=True) for phrase, (label, keyword) in BASE.items()]
    for line in SENTENCES.strip().splitlines():
        label, keyword, priority, pattern = line.split(None, 3)
        found.append(Rule(label, keyword, int(priority), pattern))
    for line in LICENSES.strip().splitlines():
        label, keyword, name = line.split(None, 2)
        identifier = re.sub("[-.]", " ", label)
        found += [Rule(label, keyword, priority, f"{before}{name}|{identifier}{after}" if priority == 3
                       and keyword in identifier.split() else f"{before}{name}{after}")
                  for priority, before, after in FORMS]
    return found


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _extract(text: Column, pattern: Column, group: int) -> Column:
    return F.call_function("regexp_extract", text, pattern, F.lit(group))


def _detections(words: Column, by_keyword: Column, keywords: Column) -> Column:
    """Every match around every keyword, as (start, stop, priority, label, base) in words."""
    def around(at: Column) -> Column:
        context = F.concat(F.lit(" "), F.array_join(F.transform(
            F.sequence(F.greatest(at - BEFORE, F.lit(0)), at + AFTER), lambda i: F.get(words, i)), " "), F.lit(" "))

        ahead, behind = F.least(at, F.lit(BEFORE)), F.least(F.size(words) - at, F.lit(AFTER + 1))

        def match(text: Column):
            def one(rule: Column) -> Column:
                # the first match that holds the keyword's place: it starts there or before, and stops after it
                pattern = F.concat(F.lit("^((?: [^ ]+){0,"), ahead, F.lit("}?) (?:"), rule["pattern"],
                                   F.lit(")(?= )(?!(?: [^ ]+){"), behind, F.lit("})"))
                return F.struct((at - ahead + _blanks(_extract(text, pattern, 1))).alias("start"),
                                (at - ahead + _blanks(_extract(text, pattern, 0))).alias("stop"),
                                rule["priority"].alias("priority"), rule["label"].alias("label"),
                                rule["base"].alias("base"))
            return F.filter(F.transform(F.element_at(by_keyword, F.get(words, at)), one), lambda d: at < d["stop"])
        return _let(context, match)

    places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.array_contains(keywords, F.get(words, i)))
    return F.array_distinct(F.flatten(F.transform(places, around)))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Notices of every document.

    Columns: doc_id, n_words, n_base (places of base phrases), first_word and
    last_word (smallest and largest word index where one begins), base_labels,
    labels (distinct, sorted, comma-joined), score (confidence of the surest
    notice, 0 without any) and n_notices (detections that no other covers).  A
    null text is empty.  Rows are judged each for itself, repeated ones too.
    """
    table: dict[str, list[Rule]] = {}
    for rule in rules():
        table.setdefault(rule.keyword, []).append(rule)
    by_keyword = F.create_map(*[x for keyword, found in table.items() for x in (F.lit(keyword), F.array(*[
        F.struct(F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"),
                 F.lit(r.pattern).alias("pattern"), F.lit(r.base).alias("base")) for r in found]))])
    keywords = F.array(*map(F.lit, table))

    state = ("struct<n_base:bigint,first:int,last:int,base_labels:array<string>,labels:array<string>,"
             "best:int,n:bigint,end1:int,end2:int,end3:int>")
    empty = F.from_json(F.lit('{"n_base":0,"base_labels":[],"labels":[],"best":0,"n":0,"end1":-1,"end2":-1,"end3":-1}'),
                        state)

    def step(s: Column, d: Column) -> Column:
        # sorted by start, then by length from the longest: an earlier one that ends as late covers this one
        covered = F.greatest(s["end3"], F.when(d["priority"] <= 2, s["end2"]),
                             F.when(d["priority"] <= 1, s["end1"])) >= d["stop"]
        own = F.array(d["label"])

        def grown(old: Column, when: Column) -> Column:
            return F.when(when & ~F.array_contains(old, d["label"]), F.concat(old, own)).otherwise(old)

        return F.struct(
            (s["n_base"] + d["base"].cast("int")).alias("n_base"),
            F.coalesce(s["first"], F.when(d["base"], d["start"])).alias("first"),
            F.coalesce(F.when(d["base"], d["start"]), s["last"]).alias("last"),
            grown(s["base_labels"], d["base"]).alias("base_labels"),
            grown(s["labels"], d["base"] | ~covered).alias("labels"),
            F.greatest(s["best"], d["priority"]).alias("best"),
            (s["n"] + (~covered).cast("int")).alias("n"),
            *[F.when(d["priority"] == p, F.greatest(s[f"end{p}"], d["stop"])).otherwise(s[f"end{p}"]).alias(f"end{p}")
              for p in (1, 2, 3)]).cast(state)

    def judge(words: Column) -> Column:
        def order(d: Column) -> Column:
            return F.struct(d["start"].alias("start"), (-d["stop"]).alias("back"), (-d["priority"]).alias("p"), d.alias("d"))

        found = F.transform(F.array_sort(F.transform(_detections(words, by_keyword, keywords), order)), lambda x: x["d"])
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.when(F.arrays_overlap(keywords, words), F.aggregate(found, empty, step)).alias("s"))

    words = F.regexp_extract_all(F.lower(F.coalesce(docs[text].cast("string"), F.lit(""))), F.lit(WORDS), F.lit(0))
    rows = docs.select(docs[doc_id].alias("doc_id"), _let(words, judge).alias("r"))
    confidence = F.create_map(*[x for p, c in CONFIDENCE.items() for x in (F.lit(p), F.lit(c))])
    text_of = lambda c: F.coalesce(F.array_join(F.array_sort(c), ","), F.lit(""))
    return rows.select("doc_id", "r.n_words", F.coalesce("r.s.n_base", F.lit(0).cast("long")).alias("n_base"),
                       F.col("r.s.first").cast("long").alias("first_word"), F.col("r.s.last").cast("long").alias("last_word"),
                       text_of(F.col("r.s.base_labels")).alias("base_labels"), text_of(F.col("r.s.labels")).alias("labels"),
                       F.coalesce(confidence[F.col("r.s.best")], F.lit(0.0)).alias("score"),
                       F.coalesce("r.s.n", F.lit(0).cast("long")).alias("n_notices"))
