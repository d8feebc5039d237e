"""Small and odd texts, made up for the tests."""

ODD = [None, "", " ", "\n\n", "a", "A b", "one two three four", "\ta\x0bb\x0cc\r d\n", "x y  z",
       "Été İſ K 😀 naïve", "don't I'LL  we've\n\n  end ", "1 22 333 4-5_6",
       "<|endoftext|> <|startoftext|>", "# * $ % & | < > !!", "line\nline\nline\n other\n other", "a b c a b c a b c",
       "!\x1c b \x85 c", "la la la la la la la la la la", "CC BY cc-by, cc by",
       "é á b́. 中文 ²½"] + ["word " * 3000 + "end", "x" * 20000]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Repeatable filler prose."""
    import random
    draw = random.Random(seed)
    stems = ["".join(random.Random(k).choices("abcdefghijklmnoprstuvw", k=2 + k % 7)) for k in range(vocabulary)]
    return " ".join(draw.choice(stems) + draw.choice(["", "", "", "", ",", ".", ".\n"]) for _ in range(words))
