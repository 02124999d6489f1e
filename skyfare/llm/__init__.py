"""Text preparation for language-model training: tokenising, scoring, filtering and formatting."""
