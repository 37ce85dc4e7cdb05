"""Business computations as lazy DataFrame plans."""
