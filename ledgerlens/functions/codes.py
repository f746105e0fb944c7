"""Code tables the features depend on."""

# Feature-name key of each transaction category code 0..36, in code order.
# Wide feature columns are named total_<KEY>, std_<KEY> and average_<KEY>.
CATEGORY_KEYS = [
    "SELF_TRANSFER", "EXTERNAL_TRANSFER", "DEPOSIT", "PAYCHECK", "MISCELLANEOUS",
    "PAYCHECK_PLACEHOLDER", "REFUND", "INVESTMENT_INCOME", "OTHER_BENEFITS",
    "UNEMPLOYMENT_BENEFITS", "SMALL_DOLLAR_ADVANCE", "TAX", "LOAN", "INSURANCE",
    "FOOD_AND_BEVERAGES", "UNCATEGORIZED", "GENERAL_MERCHANDISE", "AUTOMOTIVE", "GROCERIES",
    "ATM_CASH", "ENTERTAINMENT", "TRAVEL", "ESSENTIAL_SERVICES", "ACCOUNT_FEES",
    "HOME_IMPROVEMENT", "OVERDRAFT", "CREDIT_CARD_PAYMENT", "HEALTHCARE_MEDICAL", "PETS",
    "EDUCATION", "GIFTS_DONATIONS", "BILLS_UTILITIES", "MORTGAGE", "CHILD_DEPENDENTS", "RENT",
    "BNPL", "AUTO_LOAN",
]
CATEGORY_CODES = list(range(len(CATEGORY_KEYS)))

# Client prefix (first three characters of the consumer id) to loan product.
PRODUCTS = {
    "C01": "Personal Loans",
    "C02": "Payday Loans",
    "C03": "Credit Cards",
    "C04": "Personal Loans",
}

# Codes with a meaning of their own in the features.
PAYCHECK = 3
UNEMPLOYMENT = 9
OVERDRAFT = 25
LOAN_CODES = [12, 32, 35, 36]

# Years of the yearly category blocks.
YEARS = [2022, 2023, 2024]


def key(code: int) -> str:
    return CATEGORY_KEYS[code]
