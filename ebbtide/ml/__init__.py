"""The churn model: a class-balanced random forest with calibrated probabilities.

Training data stays on the executors. Only model parameters are collected to the driver.
"""
