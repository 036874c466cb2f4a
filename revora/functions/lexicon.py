"""Word lists used by the rule-based text functions.

These are the fixed vocabularies of the native (model-free) route. They are
plain data so that a team can review or replace them without touching code.
"""

# Sentiment cues, Portuguese then English.
POSITIVE_CUES = (
    "excelente", "ótimo", "ótima", "bom", "boa", "satisfeito", "satisfeita",
    "adorei", "recomendo", "excellent", "great", "good", "satisfied", "love",
    "recommend", "recommended",
)
NEGATIVE_CUES = (
    "péssimo", "péssima", "ruim", "insatisfeito", "insatisfeita", "lento",
    "lenta", "trava", "devolver", "terrible", "bad", "slow", "disappointed",
    "refund",
)
NEUTRAL_CUES = ("razoável", "regular", "básico", "okay", "average")

# A cue flips polarity when one of these is among the two tokens before it.
NEGATORS = ("não", "nunca", "not", "never", "no")
NEGATION_WINDOW = 2

# Review aspects, in their canonical order, with the words that name them.
ASPECT_WORDS = {
    "battery": ("bateria", "battery"),
    "screen": ("tela", "screen"),
    "performance": ("desempenho", "performance", "lento", "lenta", "trava", "slow"),
    "camera": ("câmera", "camera"),
    "sound": ("som", "sound"),
    "delivery": ("entrega", "delivery"),
    "finish": ("acabamento", "finish"),
    "keyboard": ("teclado", "keyboard"),
}
ASPECTS = tuple(ASPECT_WORDS)

# Product categories: Portuguese spelling, then the English forms that map to it.
PRODUCT_CATEGORIES = {
    "celular": ("phone",),
    "tablet": (),
    "notebook": ("laptop",),
    "fone de ouvido": ("headphones",),
    "smartwatch": (),
    "caixa de som": ("speaker",),
    "monitor": (),
    "teclado": ("keyboard",),
    "câmera digital": ("digital camera",),
    "roteador": ("router",),
}

# Words that ask for similar products in a support chat.
SIMILAR_REQUEST_WORDS = ("semelhante", "parecido", "similar", "recomendar")

# Default instruction prefixed to reviews when building model prompts.
DEFAULT_REASON_INSTRUCTION = (
    "Se o sentimento da avaliação for negativo, liste os motivos de insatisfação. Avaliação: "
)
