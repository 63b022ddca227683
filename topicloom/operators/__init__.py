"""DataFrame-to-DataFrame transformations with no built-in paths or dates."""
