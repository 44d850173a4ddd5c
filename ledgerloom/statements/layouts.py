"""HTML selectors for extracting transactions and account names from each institution's pages.

The CSS classes and attribute values below come from the source pages. To support another
institution, add a `Layout` subclass.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.markup import (
    get_attribute,
    attribute_equals,
    class_contains,
    has_class,
    has_element,
    matches_condition,
    packed_text,
    select_row_cells,
    select_all,
    select_by_id,
    select_first,
    spaced_text,
    strip,
    select_table_rows,
)
from ledgerloom.functions.money import null_to_zero, parse_money
from ledgerloom.functions.text import empty_to_null
from ledgerloom.statements import institutions


class Layout(ABC):
    """Column expressions for parsing one institution's HTML."""

    institution: str
    folder = institutions.BANKING_FOLDER
    columns = institutions.BANK_COLUMNS
    # Selector condition that identifies the transaction table.
    table: str

    @abstractmethod
    def candidates(self, page: Column) -> Column:
        """Select the table rows expected to contain transactions."""

    def cells(self, row: Column) -> Column:
        """Select the data cells of a candidate row."""
        return select_row_cells(row)

    @abstractmethod
    def is_complete(self, cells: Column) -> Column:
        """Return whether the cells form a complete transaction."""

    @abstractmethod
    def texts(self, cells: Column) -> Column:
        """Extract an array with one string per entry in ``columns``."""

    def value(self, column: str, text: Column) -> Column:
        """Convert extracted text to the statement value for the given column."""
        return text

    @abstractmethod
    def account_names(self, overview: Column) -> Column:
        """Select an overview page's account name elements; null if the account list is missing."""


class BankALayout(Layout):
    """Layout with five plain cells, hidden detail rows and descriptions truncated behind a link."""

    institution = institutions.BANK_A
    table = has_class(
        "td-table",
        "td-table-border-row",
        "td-table-border-column",
        "td-margin-bottom-medium",
    )

    def candidates(self, page: Column) -> Column:
        is_detail = class_contains("td-JShide td-details3")
        rows = select_table_rows(page, self.table)
        return F.filter(
            rows, lambda row, index: (index > 0) & ~matches_condition(row, is_detail)
        )

    def is_complete(self, cells: Column) -> Column:
        return F.size(cells) == 5

    def texts(self, cells: Column) -> Column:
        full_description = select_first(
            cells[1], "div", has_class("td-forscreenreader")
        )
        elements = F.array(
            cells[0],
            F.coalesce(full_description, cells[1]),
            cells[2],
            cells[3],
            cells[4],
        )
        return F.transform(elements, packed_text)

    def value(self, column: str, text: Column) -> Column:
        if column == "description":
            return strip(F.substring_index(text, "View more", -1))
        return (
            null_to_zero(parse_money(text))
            if column in institutions.BANK_MONEY
            else text
        )

    def account_names(self, overview: Column) -> Column:
        account_list = select_by_id(overview, "pfsTableCA_BANKBanking")
        return select_all(account_list, "a", has_class("uf-account-name-and-link"))


class BankBLayout(Layout):
    """Layout with rows identified by attribute and cells by CSS class.

    An amount cell is read only if it has the matching withdrawal or deposit class.
    """

    institution = institutions.BANK_B
    table = has_class("rbc-transaction-list-table")
    _has_content = class_contains("ng-star-inserted")

    def candidates(self, page: Column) -> Column:
        is_transaction = attribute_equals(
            "data-role", "transaction-list-table-transaction"
        )
        return select_table_rows(page, self.table, is_transaction, first_body_only=True)

    def cells(self, row: Column) -> Column:
        return select_row_cells(row, self._has_content)

    def is_complete(self, cells: Column) -> Column:
        return F.size(cells) >= 5

    def texts(self, cells: Column) -> Column:
        def keep_if_has_class(cell: Column, css_class: str) -> Column:
            return F.when(
                matches_condition(cell, class_contains(css_class)), cell
            ).otherwise("")

        elements = F.array(
            cells[0],
            F.array_join(select_all(cells[1], "div", self._has_content), " "),
            keep_if_has_class(cells[2], "rbc-transaction-list-withdraw"),
            keep_if_has_class(cells[3], "rbc-transaction-list-deposit"),
            cells[4],
        )
        return F.transform(elements, spaced_text)

    def account_names(self, overview: Column) -> Column:
        account_list = select_first(overview, "ul", has_class("accounts-list"))
        return select_all(
            account_list, "span", has_class("accounts-table__account-name")
        )


class CardLayout(Layout):
    """Layout for paginated card charges, with the category in an icon's ``title`` attribute."""

    institution = institutions.CARD
    folder = institutions.CREDIT_FOLDER
    columns = institutions.CARD_COLUMNS
    table = has_class("spend-manager-transaction-table")

    def candidates(self, page: Column) -> Column:
        return select_table_rows(page, self.table, first_body_only=True)

    def is_complete(self, cells: Column) -> Column:
        return (F.size(cells) >= 4) & has_element(F.get(cells, 1), "span")

    def texts(self, cells: Column) -> Column:
        elements = F.array(cells[0], select_first(cells[1], "span"), cells[3])
        category = get_attribute(select_first(cells[1], "img"), "title")
        return F.array_insert(F.transform(elements, spaced_text), 2, category)

    def value(self, column: str, text: Column) -> Column:
        return empty_to_null(text) if column == "category" else text

    def account_names(self, overview: Column) -> Column:
        account_list = select_first(overview, "div", has_class("credit-accounts"))
        return select_all(account_list, "div", has_class("account-name"))


LAYOUTS = {
    layout.institution: layout
    for layout in (BankALayout(), BankBLayout(), CardLayout())
}
