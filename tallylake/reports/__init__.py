"""The five standard sales reports, and the product ranking built on them."""
