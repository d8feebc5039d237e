"""Contact-detail detection and redaction against a character scanner, on all notes."""

from somnus.plans import notes
from somnus.plans.model import ClinicModel

SEPARATORS = set(" .-()")
BLANKS = set(" \t\n\x0b\f\r")


def digit_runs(text):
    """(start, end, digits) of maximal digit runs with gaps of at most two separators."""
    runs, i, n = [], 0, len(text)
    while i < n:
        if not ("0" <= text[i] <= "9"):
            i += 1
            continue
        start, end, digits = i, i + 1, 1
        j = end
        while True:
            k = j
            while k < n and k - j < 2 and text[k] in SEPARATORS:
                k += 1
            if k < n and "0" <= text[k] <= "9" and k - j <= 2:
                end, digits, j = k + 1, digits + 1, k + 1
            else:
                break
        runs.append((start, end, digits))
        i = end
    return runs


def has_phone(text):
    return any(d in (10, 11) for _, _, d in digit_runs(text))


def has_email(text):
    for i, ch in enumerate(text):
        if ch != "@" or i == 0 or text[i - 1] in BLANKS or text[i - 1] == "@":
            continue
        j = i + 1
        while j < len(text) and text[j] not in BLANKS and text[j] != "@":
            j += 1
        run = text[i + 1:j]
        if "." in run[:-1]:
            return True
    return False


def redact(text):
    out, count, i = [], 0, 0
    tokens = []
    while i < len(text):  # e-mail spans: blank-delimited runs with '@' and a later '.'
        if text[i] in BLANKS:
            tokens.append(text[i])
            i += 1
            continue
        j = i
        while j < len(text) and text[j] not in BLANKS:
            j += 1
        word = text[i:j]
        at = word.find("@")
        if at >= 0 and "." in word[at + 1:]:
            tokens.append("\0")
            count += 1
        else:
            tokens.append(word)
        i = j
    masked = "".join(tokens)
    pos = 0
    for start, end, digits in digit_runs(masked):
        if digits not in (10, 11):
            continue
        if start > 0 and masked[start - 1] in "+(":
            start -= 1
        out.append(masked[pos:start])
        out.append("\0")
        count += 1
        pos = end
    out.append(masked[pos:])
    return "".join(out).replace("\0", "[REDACTED]"), count


def test_detection_and_redaction_match_the_scanner(spark, data_root):
    stg = ClinicModel(spark, f"{data_root}/sf0.01").stg_clinician_notes
    rows = stg.select("note_id", "content").collect()
    flagged = {(r["note_id"], r["has_email"], r["has_phone"])
               for r in notes.notes_with_contact_details(stg).collect()}
    expected = {(r["note_id"], has_email(r["content"]), has_phone(r["content"]))
                for r in rows if r["content"] is not None
                and (has_email(r["content"]) or has_phone(r["content"]))}
    assert flagged == expected
    redacted = {(r["note_id"], r["redacted_content"], r["redactions"])
                for r in notes.notes_redacted(stg).collect()}
    want = {(r["note_id"], *redact(r["content"])) if r["content"] is not None
            else (r["note_id"], None, 0) for r in rows}
    assert redacted == want


def test_scanner_on_edge_cases():
    # phone numbers and addresses below are made up for the test
    assert has_phone("(200) 100-0064") and has_phone("+1 200 100 0064")
    assert not has_phone("200100006412") and not has_phone("200 - 100 0064 1")
    assert redact("call +1 (200) 100-0064 x12 or a.b@c.org") == ("call [REDACTED] x12 or [REDACTED]", 2)
