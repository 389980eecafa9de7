"""Lowercase gazetteers for the PII labelers, ordered by language: English, German, French and Spanish."""

# Common given names.
GIVEN_NAMES = frozenset(
    "alice andrew anna barbara bob charles daniel david elizabeth emily emma james jane jennifer jessica john "
    "joseph karen laura linda margaret mary matthew michael olivia patricia paul peter richard robert sarah susan "
    "thomas william andreas hans jürgen katrin klaus monika petra sabine stefan ursula wolfgang camille françois "
    "isabelle jacques jean marie michel nathalie philippe pierre sophie antonio carlos carmen francisco isabel "
    "javier josé juan lucía luis manuel maria maría".split()
)

# Common family names.
FAMILY_NAMES = frozenset(
    "anderson brown clark davis doe harris jackson johnson jones lee lewis miller moore robinson smith taylor "
    "thompson walker williams wilson becker fischer hoffmann meyer müller schmidt schneider schulz wagner weber "
    "bernard dubois dupont durand lefebvre leroy martin moreau fernández garcia garcía gonzález hernández lópez "
    "martinez martínez pérez rodriguez rodríguez sánchez".split()
)

# Honorifics and salutations.
TITLES = frozenset(
    "dear dr miss mr mrs ms prof frau herr madame mme monsieur señor señora sr sra".split()
)

# Street name prefixes and suffixes.
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way allee gasse platz straße "
    "weg chemin impasse rue avenida calle paseo plaza".split()
)

# Common top-level domains.
TOP_LEVEL_DOMAINS = frozenset("com edu gov info io net org uk de fr es".split())

# Prefixes of well-known API key and access token formats.
KEY_PREFIXES = ("akia", "aiza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")

# Stop words, and words that indicate a place or organisation name.
NON_NAME_WORDS = frozenset(
    "a an and are as at be by for from in is it of on that the this to was with bank city company county east inc "
    "institute ltd national new north south states united university west auf das dem den der des die ein eine für "
    "im ist mit nicht sich und von zu au dans de du en et la le les par pour que qui sur un une con del el las los "
    "no para por se una y".split()
)

# Context words, by PII type, that support that label when they appear shortly before a span.
POSITIVE_CUES = {
    "email": frozenset("contact email mail write courriel correo".split()),
    "ip": frozenset("address client host ip login".split()),
    "card": frozenset("card credit debit mastercard visa karte carte tarjeta".split()),
    "phone": frozenset("call fax mobile phone tel telefon téléphone teléfono".split()),
    "bank_account": frozenset("account iban transfer konto compte cuenta".split()),
    "national_id": frozenset(
        "passport security social ssn taxpayer ausweis passeport dni".split()
    ),
    "birth_date": frozenset(
        "birth birthday born dob geboren naissance née nacido nacimiento".split()
    ),
    "local_phone": frozenset(
        "call fax mobile phone tel telefon téléphone teléfono".split()
    ),
    "account_number": frozenset(
        "account card customer member patient konto compte cuenta".split()
    ),
    "address": frozenset(
        "address deliver live lives resides wohnt habite vive".split()
    ),
    "secret": frozenset(
        "apikey bearer key password secret token passwort clé contraseña".split()
    ),
    "name": TITLES
    | frozenset(
        "contact name named patient regards signed sincerely heiße appelle llamo".split()
    ),
}

# Context words that indicate a non-personal identifier when they appear shortly before a span.
NEGATIVE_CUES = frozenset(
    "build checksum commit hash invoice isbn model order published released revision serial sha sku version".split()
)
