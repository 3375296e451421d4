"""Reference data for detecting and replacing personal names in Latin, Cyrillic and Greek scripts."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """A script's common given names, honorifics, and letters for generating synthetic words.

    ``endings`` lists family name suffixes that mark gender or are typical of the script. Variants of
    a family name share one stem, and each mention keeps its own suffix.
    """

    name: str
    consonants: str
    vowels: str
    female: str
    male: str
    titles: str
    endings: str


SCRIPTS = (
    Script(
        "Latin",
        consonants="bdfghklmnprstvz",
        vowels="aeiou",
        female="""Aisha Alice Amanda Ana Anna Barbara Camille Carmen Catherine Charlotte Chloé
            Claudia Elena Elizabeth Emily Emma Fatima Francesca Giulia Hannah Helen Ingrid Isabel
            Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María
            Marie Mary Monika Nancy Nathalie Olivia Patricia Priya Rachel Sabine Sandra Sarah Sofia
            Sophie Susan Ursula""",
        male="""Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher
            Daniel David Diego Edward Francisco François George Giovanni Hans Jacques James Javier
            John José Joseph Juan Jürgen Kevin Klaus Luis Marco Matthew Michael Miguel Mohammed
            Nicolas Omar Pablo Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven
            Thomas William Wolfgang""",
        titles="Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra",
        endings="dóttir eva ev ez ova ová ov ska ski son",
    ),
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрстфх",
        vowels="аеиоу",
        female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
        titles="Господин Госпожа",
        endings="ев ева енко ин ина ов ова ская ский",
    ),
    Script(
        "Greek",
        consonants="βγδζθκλμνπρτφχ",
        vowels="αειου",
        female="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        titles="Κυρία Κύριος",
        endings="άκη άκης ίδης ίδου όπουλος οπούλου",
    ),
)

# Pools of interchangeable given names, one per script and gender.
GIVEN_NAME_POOLS = [
    names.split() for script in SCRIPTS for names in (script.female, script.male)
]
GIVEN_NAMES = [name for pool in GIVEN_NAME_POOLS for name in pool]
TITLES = [title for script in SCRIPTS for title in script.titles.split()]
FAMILY_ENDINGS = [ending for script in SCRIPTS for ending in script.endings.split()]
