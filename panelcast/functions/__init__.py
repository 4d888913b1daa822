"""Small building blocks: column expressions made of built-in functions, and Arrow batch conversions."""
