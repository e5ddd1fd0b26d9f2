"""Synthetic texts that exercise tokenizer edge cases."""

import random

_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\v",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u2028",
        "\u3000",
        "\u200b",
    ),
    *(
        "the",
        "The",
        "ing",
        "a",
        "aaaa",
        "I",
        "s",
        "t",
        "re",
        "ll",
        "'",
        "'s",
        "'ll",
        "12",
        "0",
        "²",
        "\x00",
    ),
    *(
        ".",
        "...",
        ",",
        "!",
        "-",
        "--",
        "=",
        "_",
        "<",
        "|",
        ">",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endoftext",
    ),
    *(
        "é",
        "e\u0301",
        "\u0338",
        "à",
        "ß",
        "İ",
        "ΟΣ",
        "漢字",
        "😀",
        "👩\u200d💻",
        "\U00031350",
    ),
]


def tricky_texts(count, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)]
