"""Word lists for detecting and replacing personal names and street addresses."""

# Common given names by script and gender. Names that are also common words, such as Mark or Rose, are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Ana Andrea Angela Anna Anne Barbara Camille Carmen Catherine Charlotte Chloé Christine Claudia
        Cristina Elena Elizabeth Emily Emma Fatima Françoise Gabriele Giulia Hannah Helen Helga Isabel Isabelle Jane
        Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Marta Mary Michelle
        Monika Nancy Nathalie Olivia Patricia Petra Pilar Priya Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alain Alejandro Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David
        Diego Dieter Edward Francisco François George Giovanni Hans Jacques James Javier Jean John Jorge José Joseph
        Juan Jürgen Kevin Klaus Louis Luis Lukas Manuel Marco Matthew Michael Michel Miguel Mohammed Nicolas Pablo
        Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Людмила Марина Мария Наталья Оксана Ольга Светлана Татьяна Юлия
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Максим Михаил Николай Олег Павел Сергей
    """.split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Αναστασία Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία Χριστίνα".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Παναγιώτης".split(),
}

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Sra Господин Госпожа".split()

# Surname suffixes that are preserved during replacement because they indicate gender or origin.
SURNAME_ENDINGS = "ова ева ина ская ов ев ин ский енко ος ης ας ου ska ski cka cki ová dóttir son".split()

# Street types follow the street name in English, precede it in French and Spanish, and are suffixes in German.
STREET_TYPES = {
    "english": "Street Avenue Road Boulevard Lane St Ave Rd Blvd".split(),
    "french": "rue avenue boulevard allée impasse quai".split(),
    "spanish": "Calle Avenida Paseo Carretera".split(),
    "german": "straße strasse allee gasse".split(),
}

# Particles that can appear between the street type and the street name.
STREET_PARTICLES = "de des du del la las los".split()

# Groups of letters that can be substituted for one another: the vowels and consonants of each script.
LETTER_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöúùûü",
    "çñ",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "йъь",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
