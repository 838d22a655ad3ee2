"""Data mixture weights for the training corpus."""

from claimhouse.llm.mixing import Level, Recipe

# Sources outside these domains are open web data, which would dominate the mixture without re-weighting.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}

TRAINING_MIX = Recipe(
    levels=(
        Level(
            "source",
            {"other": 0.40, "books": 0.25, "news": 0.20, "forums": 0.15},
            groups=DOMAINS,
        ),
        Level(
            "lang",
            {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14},
            default_weight=0.02,
        ),
        Level("source"),
    ),
    max_epochs=2,
)
