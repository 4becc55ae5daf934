"""Configuration for building the standard training corpus."""

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Word count of the mixture, as a multiple of the corpus word count.
MIX_BUDGET = 1.5
MAX_COPIES = 2
VOCABULARY_FILE = "word_bpe_49k.json"
