"""Machine learning jobs trained on shares. Predictive models are evaluated on later data against a simple baseline."""
