"""The fixed list of consumer features the production default model uses."""

# Names of the 156 selected model features, in the model's input order.
SELECTED_FEATURES = [
    "days_span", "avg_balance_before_transactions", "month", "average_LOAN",
    "average_CREDIT_CARD_PAYMENT", "season2", "season1", "frequency_of_small_deposits",
    "max_days_between_transactions", "std_GENERAL_MERCHANDISE", "min_credit_amount",
    "max_min_debit_ratio", "spending_efficiency", "season4", "average_SMALL_DOLLAR_ADVANCE",
    "average_EXTERNAL_TRANSFER", "credit_utilization", "refund_to_spending_ratio",
    "max_debit_amount", "credit_debit_ratio", "average_GENERAL_MERCHANDISE", "average_DEPOSIT",
    "std_transaction_amount", "average_UNCATEGORIZED", "essential_transaction_ratio",
    "std_REFUND", "std_CREDIT_CARD_PAYMENT", "std_UNCATEGORIZED", "std_MISCELLANEOUS",
    "std_ESSENTIAL_SERVICES", "entertainment_to_total_spending", "Essential_vs_NonEssential",
    "average_AUTOMOTIVE", "spending_spree", "std_GROCERIES", "std_ENTERTAINMENT",
    "average_ATM_CASH", "proportion_debits", "fees_to_total_transactions",
    "total_loan_servicing", "external_transfer_proportion", "average_TAX",
    "std_SMALL_DOLLAR_ADVANCE", "credit_rate_change", "average_TRAVEL", "count_of_credits",
    "average_ENTERTAINMENT", "average_ACCOUNT_FEES", "savings_index", "season3",
    "average_PAYCHECK", "grocery_to_total_spending", "average_INSURANCE", "std_TAX", "std_LOAN",
    "spending_variability", "high_risk_transaction_ratio", "std_ACCOUNT_FEES",
    "low_value_transactions_ratio", "std_UNEMPLOYMENT_BENEFITS", "weekend_spending_ratio",
    "std_FOOD_AND_BEVERAGES", "average_PAYCHECK_PLACEHOLDER", "average_HEALTHCARE_MEDICAL",
    "std_AUTOMOTIVE", "high_value_transactions_ratio", "essential_to_non_essential_ratio",
    "financial_aid_dependency", "std_DEPOSIT", "std_HEALTHCARE_MEDICAL",
    "average_ESSENTIAL_SERVICES", "std_ATM_CASH", "miscellaneous_to_total_spending",
    "health_to_insurance_ratio", "essential_spending", "average_credit_amount",
    "average_REFUND", "low_value_transactions", "credit_debit_interaction", "log_credit",
    "avg_days_between_transactions", "proportion_credits", "average_GROCERIES",
    "insurance_spending_ratio", "self_transfer_ratio", "average_INVESTMENT_INCOME",
    "max_credit_amount", "advance_to_deposit_ratio", "std_INSURANCE",
    "average_FOOD_AND_BEVERAGES", "transactions_count", "frequency_of_small_withdrawals",
    "savings_ratio", "external_transfer_ratio", "frequency_of_large_withdrawals",
    "average_MISCELLANEOUS", "credit_debit_ratio_2", "std_TRAVEL", "high_value_transactions",
    "average_UNEMPLOYMENT_BENEFITS", "average_PETS", "non_essential_spending",
    "count_of_debits", "weekday_spending_ratio", "frequent_overdrafts", "std_PETS",
    "transaction_gap", "average_GIFTS_DONATIONS", "average_RENT", "std_HOME_IMPROVEMENT",
    "std_EXTERNAL_TRANSFER", "credit_squared", "average_debit_amount", "std_SELF_TRANSFER",
    "average_transaction_frequency", "min_debit_amount", "large_transactions", "std_PAYCHECK",
    "transaction_diversity", "average_SELF_TRANSFER", "dow_3", "investment_to_income_ratio",
    "total_debit", "average_debit_spending", "average_credit_spending",
    "frequency_of_large_deposits", "std_PAYCHECK_PLACEHOLDER", "average_HOME_IMPROVEMENT",
    "std_INVESTMENT_INCOME", "average_EDUCATION", "average_OVERDRAFT", "debit_cubed", "dow_2",
    "total_credit", "loan_servicing_ratio", "log_max_debit", "loan_to_income_ratio",
    "average_BNPL", "std_EDUCATION", "net_flow", "regular_salary", "std_BNPL",
    "log_max_credit", "is_high_spending_season", "unemployment_benefits_within_90_days",
    "std_RENT", "expense_to_income_ratio", "std_OTHER_BENEFITS", "average_CHILD_DEPENDENTS",
    "dow_0", "average_OTHER_BENEFITS", "std_GIFTS_DONATIONS", "high_spending_rate",
    "std_OVERDRAFT", "dow_4", "dow_6",
]
