"""Gender, script and inflection of person names, and generation of matching surrogate names."""

import unicodedata
from random import Random

# Common given names by script and gender.
GIVEN_NAMES = {
    "latin female": "Alice Ana Angela Anna Barbara Camille Carmen Catherine Claire Claudia Elena "
    "Elizabeth Emily Emma Hannah Helen Isabel Isabelle Jane Jennifer Jessica Julia Karen Laura "
    "Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Olivia Patricia Petra Sabine "
    "Sarah Sofia Sophie Susan Ursula",
    "latin male": "Alejandro Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel "
    "David François George Hans Jacques James Javier Jean John José Joseph Juan Jürgen Klaus Luis "
    "Manuel Matthew Michael Miguel Nicolas Paul Pedro Peter Philippe Pierre Richard Robert Stefan "
    "Steven Thomas William Wolfgang",
    "cyrillic female": "Анастасия Анна Дарья Екатерина Елена Ирина Людмила Марина Мария Наталья "
    "Ольга Светлана Татьяна Юлия",
    "cyrillic male": "Александр Алексей Андрей Владимир Дмитрий Евгений Иван Игорь Максим Михаил "
    "Николай Павел Пётр Сергей",
    "greek female": "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    "greek male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Surrogate given names. When a pool is exhausted, names are combined with hyphens.
SURROGATE_NAMES = {
    "latin female": "Adele Bianca Celia Clara Delia Edith Fiona Flora Greta Hilda Irene Judith "
    "Leona Lydia Miriam Nadia Nora Regina Selma Sylvia Tessa Vera Viola Wanda",
    "latin male": "Adrian Albert Bruno Conrad Edgar Felix Gregor Hector Hugo Jonas Leon Lionel "
    "Marcel Milton Nestor Oscar Otto Roland Ruben Simon Tobias Victor Walter Xavier",
    "cyrillic female": "Алиса Валерия Варвара Вероника Диана Зоя Инна Кира Лариса Лидия Нина "
    "Полина Раиса Тамара Ульяна Яна",
    "cyrillic male": "Аркадий Борис Вадим Геннадий Глеб Григорий Захар Леонид Матвей Руслан "
    "Степан Тимофей Фёдор Эдуард Яков Ярослав",
    "greek female": "Αλίκη Αριάδνη Δανάη Δάφνη Ηλέκτρα Θάλεια Ισμήνη Λυδία Μυρτώ Νεφέλη Φοίβη Χλόη",
    "greek male": "Αχιλλέας Ερμής Θωμάς Ιάσονας Λεωνίδας Λουκάς Μάρκος Ορέστης Στέφανος Φίλιππος",
}
# Consonants and vowels used to generate surnames, by script.
SYLLABLE_LETTERS = {
    "latin": ("bdfghklmnprstvw", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδζκλμνπρτφχ", "αειο"),
}
# Case endings of Russian given names, keyed by nominative ending. The order is nominative,
# genitive, dative, accusative, instrumental, prepositional.
_CASE_ENDINGS = {
    "ия": "ия ии ии ию ией ии",
    "ий": "ий ия ию ия ием ии",
    **{f"{c}а": f"{c}а {c}и {c}е {c}у {c}ой {c}е" for c in "гкх"},
    "я": "я и е ю ей е",
    "а": "а ы е у ой е",
    "й": "й я ю я ем е",
    "ь": "ь я ю я ем е",
    "": " а у а ом е",
}
_IRREGULAR_STEMS = {"павел": "павл", "пётр": "петр"}
# Endings of Russian patronymics and of Russian and Greek surnames, masculine nominative first.
_FAMILY_NAME_ENDINGS = [
    *(
        [f"{v}в{e}" for e in "ич ича ичу ичем иче на ны не ну ной".split()]
        for v in "ое"
    ),
    *(
        [f"{c}к{e}" for e in "ий ого ому им ом ая ой ую ие их ими".split()]
        for c in "сц"
    ),
    *(
        [s + e for e in " а у ым е ой ы ых ыми".split(" ")]
        for s in ("ов", "ев", "ёв", "ин")
    ),
    ["ος", "ου"],
    ["ης", "η"],
    ["ας", "α"],
]
_MASCULINE_BY_ENDING = {
    form: forms[0] for forms in _FAMILY_NAME_ENDINGS for form in forms
}


def detect_script(word: str) -> str:
    """Return the script of the word's first letter, such as ``latin``."""
    return unicodedata.name(word[0]).split()[0].lower()


def decline_name(name: str) -> list[str]:
    """Return the six case forms of a lowercase Russian name, or ``[name]`` for other scripts."""
    if detect_script(name) != "cyrillic":
        return [name]
    ending = next(filter(name.endswith, _CASE_ENDINGS))
    stem = _IRREGULAR_STEMS.get(name, name.removesuffix(ending))
    return [name, *(stem + suffix for suffix in _CASE_ENDINGS[ending].split(" ")[1:])]


_SHAPE_BY_NAME = {
    name.lower(): shape
    for shape, names in GIVEN_NAMES.items()
    for name in names.split()
}
GIVEN_NAME_BY_FORM = {
    form: name for name in _SHAPE_BY_NAME for form in decline_name(name)
}


def family_name_ending(word: str) -> str:
    """Return the patronymic or surname ending of a lowercase word, or an empty string if none."""
    endings = (word[-size:] for size in range(6, 0, -1) if len(word) > size)
    return (
        ""
        if word in GIVEN_NAME_BY_FORM
        else next(filter(_MASCULINE_BY_ENDING.get, endings), "")
    )


def lemmatize_name(word: str) -> str:
    """Return a name's lemma: the lowercase nominative, masculine for surnames and patronymics."""
    word = word.lower()
    ending = family_name_ending(word)
    return GIVEN_NAME_BY_FORM.get(word) or word.removesuffix(
        ending
    ) + _MASCULINE_BY_ENDING.get(ending, "")


def get_name_shape(lemma: str, gender: str | None) -> str:
    """Return the shape a surrogate for ``lemma`` must match: its script plus gender or ending.

    ``gender`` applies only to given names.
    """
    script = detect_script(lemma)
    ending = family_name_ending(lemma)
    return (
        _SHAPE_BY_NAME.get(lemma)
        or f"{script} {gender if gender and not ending else f'-{ending}'}"
    )


def generate_name(shape: str, rng: Random, attempt: int) -> str:
    """Generate a lowercase surrogate name. Later attempts use longer names to enlarge the pool."""
    if shape in SURROGATE_NAMES:
        return "-".join(
            rng.choices(SURROGATE_NAMES[shape].split(), k=1 + attempt // 3)
        ).lower()
    script, ending = shape.split(" -")
    consonants, vowels = SYLLABLE_LETTERS[script]
    letter_pools = [consonants, vowels] * (2 + attempt // 2) + [consonants]
    return "".join(map(rng.choice, letter_pools)) + ending


def format_name(surface_form: str, lemma: str, surrogate: str) -> str:
    """Inflect and capitalize ``surrogate`` to match ``surface_form``, a mention of ``lemma``."""
    word = surface_form.lower()
    ending = family_name_ending(lemma)
    if ending:
        surrogate = surrogate.removesuffix(ending) + word.removeprefix(
            lemma.removesuffix(ending)
        )
    elif word in decline_name(lemma):
        surrogate = decline_name(surrogate)[decline_name(lemma).index(word)]
    return surrogate.upper() if surface_form.isupper() else surrogate.title()
