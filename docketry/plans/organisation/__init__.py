"""The organisation structure: units, positions, roles and the people who hold them."""
