SELECT PaymentID, OpportunityID, Amount_payment, ProductType, BaseCommission, DealHasRefund
FROM audit WHERE DealHasRefund
