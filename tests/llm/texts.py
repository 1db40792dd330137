"""Synthetic words and documents for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"

# Covers null and blank text, whitespace variants, and unusual Unicode characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n",
    "one",
    "Two words",
    "a\tb\x0bc\x0cd\re\xa0f g\x1ch\x85i",
    "İÉ ǅ \U0001f600 \U00010400x \0 é",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    """Generate reproducible random text from a list of syllables."""

    def __init__(
        self, seed: int = 0, syllables: str = "ba de fi go hu ka le mi no pu ra se"
    ):
        super().__init__(seed)
        self.syllables = syllables.split()

    def word(self) -> str:
        return "".join(self.choices(self.syllables, k=self.randint(1, 3)))

    def prose(self, num_words: int) -> str:
        return " ".join(self.word() for _ in range(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(num_edits):
            position = self.randrange(len(words) + 1)
            words[position : position + self.randrange(2)] = [
                self.word()
            ] * self.randrange(2)
        return " ".join(words)
