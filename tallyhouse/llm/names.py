"""Name and script reference data for detecting personal names and generating pseudonyms."""

from typing import NamedTuple

# Common given names by script and gender. Replacements are drawn from the same entry.
GIVEN_NAMES = {
    ("Latin", "female"): """
        Alice Amanda Ana Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen
        Laura Linda Lisa Lucía Margaret Maria Marie Mary María Monika Nancy Nathalie Olivia Patricia
        Petra Priya Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula""",
    ("Latin", "male"): """
        Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Bob Brian Carlos Charles
        Christopher Daniel David Edward François George Hans Henry Jacques James Javier John Joseph
        José Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter
        Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang""",
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия""",
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей""",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

GENDER_OF_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}

# Honorifics and the gender they imply. A capitalized word following one is treated as a name.
GENDER_OF_TITLE = {
    **dict.fromkeys("Frau Madame Miss Mme Mrs Ms Señora Sra".split(), "female"),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr".split(), "male"),
    **dict.fromkeys("Dr Prof".split()),
}

# Name particles are not identifying, so they are left unchanged.
PARTICLES = "al bin da de del della den der di dos du ibn la le ten ter van von".split()

# An initial is replaced by another letter from the same alphabet.
ALPHABETS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
)


class Syllables(NamedTuple):
    """Letters and suffixes used to generate synthetic names in one script.

    A family name matching ``feminine_pattern`` gets the ``feminine`` suffix; all others get the
    ``masculine`` suffix. Given names end in ``male_given`` or ``female_given``.
    """

    consonants: str
    vowels: str
    masculine: str
    feminine: str
    feminine_pattern: str
    male_given: str
    female_given: str


NAME_SYLLABLES = {
    "Cyrillic": Syllables(
        "бвгдзклмнпрстф", "аеиоу", "нов", "нова", "[ая]$", "мир", "мира"
    ),
    "Greek": Syllables(
        "βγδζθκλμνπρστφχ", "αειο", "πουλος", "πουλου", "[^ς]$", "νος", "νη"
    ),
    "Latin": Syllables(
        "bdfghklmnprstvw", "aeiou", "n", "nova", "(?:ova|ová|eva|ska)$", "ro", "ra"
    ),
}

# First and last character of the replacement range for each script.
LETTER_RANGES = {
    "Latin": "az",
    "Greek": "αρ",
    "Cyrillic": "ая",
    "Hebrew": "את",
    "Arabic": "اغ",
    "Devanagari": "कह",
    "Thai": "กฮ",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Han": "一龥",
    "Hangul": "가힣",
}
