"""Models trained on earlier commitments and evaluated on later ones."""
