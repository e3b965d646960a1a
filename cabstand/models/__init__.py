"""Models trained on trip data. Predictive models are evaluated on a later, held-out period."""
