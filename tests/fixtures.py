"""Tiny hand-checked stars: a clean one (sales 1-6) and a dirty one (sales 1-9).

The dirty sales add an unknown customer (7), a zero-revenue line (8) and a line with
null date and discount (9); products 2 and 3 tie on revenue in the dirty set.
"""

from __future__ import annotations

CUSTOMERS = [
    (1, "Ana", "ana@example.com", "555", "Monterrey", "Norte", "Corporativo", None),
    (2, "Luis", "luis@example.com", "556", "Oaxaca", "Sur", "PYME", None),
    (3, "Eva", "eva@example.com", "557", "Saltillo", "Norte", "Personal", None),
    (4, "Noa", "noa@example.com", "558", "Puebla", "Este", "Personal", None),
]
PRODUCTS = [
    (1, "Laptop", "Electrónica", "Laptops", "TechPro", 100.0, 150.0),
    (2, "Pan", "Hogar", "Cocina", "FoodBest", 10.0, 12.0),
    (3, "Snack", "Alimentos", "Snacks", "FoodBest", 20.0, 30.0),
]
SELLERS = [
    (1, "Marta", "marta@example.com", "Centro", "Zona A", None),
    (2, "Raúl", "raul@example.com", "Sur", "Zona B", None),
]
SALES = [
    (1, 20230101, 1, 1, 1, 2, 150.0, 0.10, 200.0, 270.0, 70.0),
    (2, 20230115, 2, 2, 2, 10, 12.0, 0.05, 100.0, 114.0, 14.0),
    (3, 20231130, 1, 2, 1, 5, 12.0, 0.20, 50.0, 48.0, -2.0),
    (4, 20240229, 3, 3, 2, 4, 30.0, 0.00, 80.0, 120.0, 40.0),
    (5, 20241230, 2, 1, 2, 1, 150.0, 0.02, 100.0, 147.0, 47.0),
    (6, 20241230, 3, 3, 1, 1, 30.0, 0.00, 20.0, 30.0, 10.0),
    (7, 20241230, 99, 3, 1, 1, 12.0, 0.00, 20.0, 12.0, -8.0),
    (8, 20230115, 2, 2, 2, 0, 12.0, 0.00, 0.0, 0.0, 0.0),
    (9, None, 1, 1, 1, 1, 150.0, None, 100.0, -150.0, -250.0),
]
