"""Gazetteers used by labelers to classify PII candidates. All entries are lowercase."""

# Common given names that are rarely ordinary words.
GIVEN_NAMES = """
    ahmed alejandro alice amanda andrew angela anthony antonio barbara brian carlos carmen catherine
    charles christopher claire daniel david deborah diego dmitri edward elena elizabeth emily emma
    fatima francisco françois george giovanni hannah hans helen hiroshi isabel jacques james javier
    jennifer jessica john josé joseph joshua juan julia jürgen karen katharina kevin klaus laura
    linda lisa lucia luis margaret maria marie mary matthew michael michelle miguel mohammed nancy
    nathalie nicolas olga oliver olivia pablo patricia paul pedro peter philippe pierre priya rahul
    rebecca richard robert sabine samuel sandra sarah sofia sophie stefan steven susan thomas ursula
    william wolfgang yuki
""".split()

# Common family names that are rarely ordinary words.
FAMILY_NAMES = """
    anderson becker bernard clark davis dubois durand fernandez fischer garcia gomez gonzalez harris
    hernandez hoffmann ivanov jackson johnson jones khan kowalski kumar lefebvre lewis lopez martin
    martinez meyer miller moore moreau müller nguyen patel perez robinson rodriguez rossi sanchez
    santos schmidt schneider schulz silva singh smith suzuki tanaka taylor thompson wagner wang
    weber williams wilson zhang
""".split()

# Words that are often capitalized but are not part of a person's name.
NAME_STOPWORDS = """
    a an and are as at by das de del der des die el et for from in is it la le les los of on or que
    than that the this to und was with airport avenue bank city college company corporation county
    foundation general hotel inc institute lake license limited public river road saint school
    software street university version
""".split()

TITLES = "mr mrs ms miss dr prof sir dear herr frau madame monsieur señor señora sr sra".split()

STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd street st way".split()
)

MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail outlook proton protonmail yahoo yandex".split()
)

# Role-based mailboxes, which do not identify an individual.
ROLE_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support".split()
)

# Card number (IIN) prefixes of the major payment networks.
CARD_PREFIXES = (
    "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 64 65".split()
)

# Calling codes of populous countries, and North America's toll-free area codes.
CALLING_CODES = (
    "1 7 20 27 31 33 34 39 41 43 44 48 49 52 55 61 62 81 82 86 90 91 92 234".split()
)
TOLL_FREE = "800 833 844 855 866 877 888".split()

# Prefixes of private and reserved IPv4 addresses, which do not identify a public host.
LOCAL_NETWORKS = "0. 10. 127. 169.254. 192.168. 255.".split()

IBAN_COUNTRIES = (
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se".split()
)

# API key and access token prefixes of well-known services.
KEY_PREFIXES = "aiza akia gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Context words indicating that the following number or code is not a personal identifier.
NON_PII_CUES = """
    article build checksum commit digest doi hash invoice isbn item md5 model order patent release
    section serial sha sha1 sha256 sku ticket tracking version
""".split()
