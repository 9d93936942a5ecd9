"""DataFrame transformations. They have no input or output paths of their own."""
