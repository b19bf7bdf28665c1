"""Models for questions and repositories. Predictive models are evaluated on held-out rows."""
