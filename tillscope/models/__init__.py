"""Models trained on shop activity, with separate fitting and scoring steps."""
